"""Test WARC parsing and revisit resolution. All records are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from leadledger.llm.revisits import resolve_revisits
from leadledger.llm.warc import canonical_url, parse_records
from tests.building import create_df
from tests.comparing import collect_sorted


def record(record_id, page, offset_seconds, status, *headers, body=b"", warc=()):
    http_head = "\r\n".join([f"HTTP/1.1 {status} -", *headers, "", ""])
    http_response = http_head.encode() + body if status else b""
    captured_at = datetime(2024, 3, 10, 6) + timedelta(seconds=offset_seconds or 0)
    fields = [
        f"WARC-Type: {'revisit' if status in (304, None) else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {page if ':' in page else f'http://example.org/{page}'}",
        f"WARC-Date: {'never' if offset_seconds is None else captured_at.isoformat() + 'Z'}",
        f"Content-Length: {len(http_response)}",
        *warc,
    ]
    return (
        "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()
        + http_response
        + b"\r\n\r\n"
    )


def parse_raw_records(spark, records):
    return parse_records(
        create_df(spark, "record binary, head int", [(r, 0) for r in records])
    )


def test_parses_records_into_headers_and_exact_payload(spark):
    body = bytes(range(256)) * 2000 + b"\r\n\r\n"
    valid_record = record(
        "a", "é", 0, 200, "X-Name:  é ", "Folded: a", "\tb", "Empty:", body=body
    )
    parsed_df = parse_raw_records(
        spark, [valid_record, valid_record[:-10], b"junk", b"", None]
    )
    headers = [("x-name", "é"), ("folded", "a b"), ("empty", "")]
    assert collect_sorted(parsed_df, "url", "status", "headers", "payload") == [
        ("http://example.org/é", 200, headers, body),
        *[(None, None, None, None)] * 4,
    ]


def test_canonical_urls(spark):
    urls = {
        "HTTPS://user@WWW.Example.org:443/A/?b=2&utm_source=x&a=1#top": "example.org/A?a=1&b=2",
        "<http://example.org/>": "example.org",
        "http://example.org:8080?": "example.org:8080",
        "dns:example.org": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", [(url,) for url in urls])
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == urls


def test_outcomes_and_merged_headers(spark):
    original_headers = [
        'ETag: "1"',
        "Content-Length: 3",
        "Vary: a",
        "Vary: b",
        "Age: 1",
        "Last-Modified: Mon",
    ]
    revisit_headers = [
        'ETag: W/"1"',
        "Content-Length: 0",
        "Vary: c",
        "Connection: Age",
        "Age: 2",
    ]
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    )
    records = [
        record("old", "p", 0, 200, 'ETag: "0"', body=b"old"),
        *[record("new", "p", 10, 200, *original_headers, body=b"new")] * 2,
        record("cut", "p", 11, 200, body=b"c", warc=["WARC-Truncated: length"]),
        record("error", "p", 12, 500),
        *[
            record(
                "by tag", "https://www.example.org/p/#x", 90_000, 304, *revisit_headers
            )
        ]
        * 2,
        record("by date", "p", 20, 304, "Last-Modified: Mon"),
        record("tag first", "p", 20, 304, 'ETag: "0"', "Last-Modified: Mon"),
        record("same time", "p", 10, 304, 'ETag: "0"'),
        record("bare", "p", 20, None, warc=[profile]),
        record("too early", "p", 0, 304),
        record("undated", "p", None, 304),
        record("unknown", "q", 20, 304),
    ]
    resolved = resolve_revisits(
        parse_raw_records(spark, records).withColumn("key", F.lit(1))
    ).collect()
    assert sorted(
        (r.record_id, r.outcome, r.original_id, r.payload) for r in resolved
    ) == [
        ("bare", "unvalidated", "new", b"new"),
        ("by date", "resolved", "new", b"new"),
        ("by tag", "resolved", "new", b"new"),
        ("same time", "resolved", "old", b"old"),
        ("tag first", "validator_mismatch", "new", None),
        ("too early", "no_original", None, None),
        ("undated", "no_original", None, None),
        ("unknown", "no_original", None, None),
    ]
    [merged_headers] = [row.headers for row in resolved if row.record_id == "by tag"]
    retained_headers = [("content-length", "3"), ("age", "1"), ("last-modified", "Mon")]
    assert merged_headers == [*retained_headers, ("etag", 'W/"1"'), ("vary", "c")]


def test_as_of_join_matches_brute_force(spark):
    rng = Random(3)
    captures = [
        (
            rng.randrange(60) * 900,
            f"{n:03d}",
            rng.choice("aaab"),
            rng.choice([200] + [304] * 9),
        )
        for n in range(400)
    ]

    def find_original_id(time, page):
        prior_responses = (c for c in captures if c[0] < time and c[2:] == (page, 200))
        return max(prior_responses, default=(0, None))[1]

    records_df = parse_raw_records(
        spark,
        [
            record(record_id, page, time, status)
            for time, record_id, page, status in captures
        ],
    )
    expected = [
        (record_id, find_original_id(time, page))
        for time, record_id, page, status in captures
        if status == 304
    ]
    assert (
        collect_sorted(resolve_revisits(records_df), "record_id", "original_id")
        == expected
    )
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []

"""Resolve "304 Not Modified" WARC revisit records to the content of their original responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.llm.tasks import materialize
from leadledger.llm.warc import canonical_url, header
from leadledger.operators.frames import (
    join_many_to_one,
    latest_per_key,
    with_column_once,
)

# Headers that a 304 must not update (RFC 9111, 3.1 and 3.2): hop-by-hop headers and those that
# describe the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_BLOCK_SECONDS = 3600


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit to the latest prior full response for its canonical URL.

    A full response has status 200 and is not truncated. It must be strictly earlier than the
    revisit, and timestamp ties are broken by the greatest record id. The ``outcome`` is

    - ``resolved`` if their ETags match, falling back to Last-Modified and then payload digests;
    - ``unvalidated`` if they have no validator in common to confirm or contradict the match;
    - ``validator_mismatch`` if the page changed in a capture missing from the archive;
    - ``no_original`` if there is no such response, or the revisit has no URL or timestamp.

    Revisits are deduplicated by record id, URL and timestamp. Other records produce no output.

    Args:
        records: Output of ``warc.parse_records``. Extra columns are ignored.

    Returns:
        ``record_id``, ``url``, ``captured_at``, ``outcome``, ``original_id`` and ``original_at``.
        ``resolved`` and ``unvalidated`` rows also include the original's ``payload`` and its
        ``headers``, merged with the revisit's updatable headers.
    """
    record_type = F.col("record_type")
    status = F.col("status")
    is_full = (
        (record_type == "response") & (status == 200) & F.col("truncated").isNull()
    )
    not_modified = (status == 304) | F.col("profile").endswith("/server-not-modified")
    is_revisit = (record_type == "revisit") & not_modified
    metadata = F.struct("record_id", "url", "captured_at", "payload_digest", "headers")
    captures = records.filter(is_full | is_revisit).select(
        F.monotonically_increasing_id().alias("key"),
        canonical_url(F.col("url")).alias("page"),
        F.unix_micros("captured_at").alias("at"),
        (record_type == "response").alias("is_full"),
        metadata.alias("record"),
        F.xxhash64("headers", "payload").alias("content"),
        "payload",
    )
    captures = materialize(captures, "captures")

    # Match on keys and timestamps first, so payloads are shuffled only once, in the final join.
    originals = captures.filter("is_full").select(
        F.col("key").alias("original_key"), F.col("record").alias("original"), "payload"
    )
    revisits = captures.filter("NOT is_full").select("page", "at", "record", "content")
    revisits = latest_per_key(
        revisits, ["record.record_id", "record.url", "at"], ["content"]
    )
    matched = join_many_to_one(
        revisits, _find_latest_prior_responses(captures), ["page", "at"], "left"
    )
    with_originals = join_many_to_one(matched, originals, "original_key", "left")

    revisit = F.col("record")
    original = F.col("original")
    is_usable = F.col("outcome").isin("resolved", "unvalidated")
    return with_column_once(
        with_originals, "outcome", _resolution_status(revisit, original)
    ).select(
        "record.record_id",
        "record.url",
        "record.captured_at",
        "outcome",
        original["record_id"].alias("original_id"),
        original["captured_at"].alias("original_at"),
        F.when(is_usable, merge_headers(original["headers"], revisit["headers"])).alias(
            "headers"
        ),
        F.when(is_usable, F.col("payload")).alias("payload"),
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Append the updatable incoming headers, dropping any stored headers with the same name."""
    empty = F.array().cast("array<struct<name: string, value: string>>")
    stored, incoming = F.coalesce(stored, empty), F.coalesce(incoming, empty)
    connection = F.filter(incoming, lambda field: field["name"] == "connection")[
        "value"
    ]
    hop_by_hop_names = F.split(F.lower(F.array_join(connection, ",")), r"\s*,\s*")
    non_updatable = F.concat(F.lit(list(NON_UPDATABLE_HEADERS)), hop_by_hop_names)
    updatable = F.filter(
        incoming, lambda field: ~F.array_contains(non_updatable, field["name"])
    )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored, lambda field: ~F.array_contains(updates["name"], field["name"])
        )
        return F.concat(unchanged, updates)

    # Wrapping in ``transform`` evaluates the updatable headers once, not once per stored header.
    return F.transform(F.array(updatable), apply_updates)[0]


def _resolution_status(revisit: Column, original: Column) -> Column:
    def get_etag(record: Column) -> Column:
        """Return the ETag without the weak prefix (``W/``), which conditional requests ignore."""
        return F.regexp_replace(header(record["headers"], "etag"), "^W/", "")

    same_digest = F.lower(revisit["payload_digest"]) == F.lower(
        original["payload_digest"]
    )
    validators_match = F.coalesce(
        get_etag(revisit) == get_etag(original),
        header(revisit["headers"], "last-modified")
        == header(original["headers"], "last-modified"),
        # Some crawlers record the digest of the 304's empty body, so a mismatch is inconclusive.
        F.when(same_digest, True),
    )
    return (
        F.when(original.isNull(), "no_original")
        .when(validators_match.isNull(), "unvalidated")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the latest prior response's ``original_key`` for each revisit ``page`` and ``at``.

    Captures are aggregated by timestamp and ordered within hourly buckets. The window across
    buckets sees only one row per hour, so no task holds all captures of a heavily crawled page.
    """
    response = F.when(
        F.col("is_full"), F.struct("at", "record.record_id", "content", "key")
    )
    by_timestamp = (
        captures.dropna(subset=["page", "at"])
        .groupBy(
            "page", "at", F.floor(F.col("at") / (_BLOCK_SECONDS * 10**6)).alias("block")
        )
        .agg(
            F.max(response).alias("response"),
            F.bool_or(~F.col("is_full")).alias("revisited"),
        )
    )

    def get_prior_response(partition_columns: list[str], order_column: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    buckets = by_timestamp.groupBy("page", "block").agg(
        F.max("response").alias("response"), F.bool_or("revisited").alias("needed")
    )
    across_buckets = buckets.withColumn(
        "carried", get_prior_response(["page"], "block")
    ).filter("needed")
    within_bucket = by_timestamp.withColumn(
        "inside", get_prior_response(["page", "block"], "at")
    ).filter("revisited")
    original_key = F.coalesce("inside", "carried")["key"].alias("original_key")
    return within_bucket.join(across_buckets, ["page", "block"]).select(
        "page", "at", original_key
    )

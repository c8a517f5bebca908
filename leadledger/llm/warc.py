"""Parse WARC records and the HTTP responses they contain."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tasks import map_texts, utf8

# Maps output column names to WARC header fields.
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_HTTP_TYPES = {
    "status": pa.int32(),
    "headers": pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
    "payload": pa.binary(),
}
_HTTP_SCHEMA = (
    "status int, headers array<struct<name: string, value: string>>, payload binary"
)

_EMPTY_LINE = re.compile(rb"\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_FIELD = re.compile(r"\n([^:\r\n]+):([^\r\n]*)")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})\b")
_LENGTH = re.compile("[0-9]{1,18}")

# Tracking query parameters, which only identify the traffic source.
_TRACKING = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_URL = r"(?is)^<?https?://(?:[^/?#]*@)?([^/?#>]+)([^?#>]*)\??([^#>]*)"


def parse_records(df: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse complete, uncompressed WARC records into headers and payload.

    A record that is null, is not WARC or is shorter than its Content-Length produces an all-null
    row, so that malformed records can be counted. An unparseable date or status is null.

    Returns:
        ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``payload_digest``
        and ``truncated``; and from the HTTP response, if the record contains one, ``status``,
        ``headers`` (lowercase ``name`` and ``value``, in order) and the binary ``payload``.
    """
    column_types = dict.fromkeys(_WARC_FIELDS, pa.string()) | _HTTP_TYPES

    def parse_batch(records: pa.Array) -> dict[str, pa.Array]:
        columns = zip(*map(_parse_record, records.to_pylist()), strict=True)
        return {
            name: pa.array(values, column_types[name])
            for name, values in zip(column_types, columns)
        }

    schema = ", ".join([*(f"{name} string" for name in _WARC_FIELDS), _HTTP_SCHEMA])
    return map_texts(df.select(utf8(record_column)), parse_batch, schema).withColumns(
        {
            "record_type": F.lower("record_type"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
        }
    )


def header(headers: Column, name: str) -> Column:
    """Return the first value of a header. ``name`` must be lowercase."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not HTTP or HTTPS.

    Removes the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment. Lowercases the host and sorts the query parameters.
    """
    host, path, query = (
        F.regexp_extract(F.trim(url), _URL, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(F.lower(host), r"^www\.|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(_TRACKING)
    )
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    return F.concat(
        F.nullif(host, F.lit("")), F.concat_ws("?", F.rtrim(path, F.lit("/")), query)
    )


def _parse_record(record: bytes) -> tuple:
    warc_headers, body = _split_message(record)
    fields = dict(reversed(warc_headers))
    length = fields.get("content-length", "")
    if not (
        record.startswith(b"WARC/")
        and _LENGTH.fullmatch(length)
        and int(length) <= len(body)
    ):
        return (None,) * (len(_WARC_FIELDS) + len(_HTTP_TYPES))
    block = body[: int(length)]
    status = _STATUS.match(block)
    response = (
        (int(status[1]), *_split_message(block))
        if status
        else (None,) * len(_HTTP_TYPES)
    )
    return *map(fields.get, _WARC_FIELDS.values()), *response


def _split_message(message: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Split a message into headers and body at the first blank line, skipping the start line."""
    head, *body = _EMPTY_LINE.split(message, maxsplit=1)
    text = head.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _FOLD.sub(" ", text)
    fields = [
        (name.strip().lower(), value.strip(" \t"))
        for name, value in _FIELD.findall(text)
    ]
    return fields, b"".join(body)

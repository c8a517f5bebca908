"""Detect and redact credentials in text.

Three regexes match credential assignments, access key IDs and long hex strings. In addition, base64
and hex candidates are decoded, and reported only if they parse as a private key or a signed token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.key_formats import (
    PEM_START,
    decode_base64,
    estimate_key_size,
    detect_private_key,
    detect_jwt,
)
from leadledger.llm.tasks import ship_library, utf8

PATTERN_KINDS = ("assign", "access", "hex")

Span = tuple[str, int, int]

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.ASCII
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_LONG_HEX = re.compile("[0-9a-f]{16,}")

# DER starts with the byte 0x30, which is "M" in base64. The other prefixes match an OpenSSH key
# and a base64-encoded PEM file. "eyJ" is the base64 prefix of a JSON object.
_BASE64_KEY_START = "(?:M[A-I][A-Za-z0-9+/_-]{38}|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)"
_HEX_KEY_START = "30(?:[: ]?[0-9a-fA-F]{2}){12}"
_TOKEN_START = "e[wy][A-Za-z0-9_-]{14}"
# Keys span multiple lines, and the line breaks are escaped inside JSON and source code.
_BREAK = r"(?:[ \t\r\n]|\\[nr])"
_BASE64_DIGIT = "[A-Za-z0-9+/_-]"
_HEX_DIGIT = "[0-9a-fA-F]"
_ENCODINGS = (
    (
        re.compile(_BASE64_KEY_START),
        re.compile(rf"{_BREAK}*+({_BASE64_DIGIT}{{1,256}})"),
        6,
    ),
    (
        re.compile(_HEX_KEY_START),
        re.compile(rf"(?::|{_BREAK})*+({_HEX_DIGIT}{{1,256}})"),
        4,
    ),
)
_TOKEN = re.compile(
    rf"(?<![\w-]){_TOKEN_START}[\w-]*+(?=((?:\.[\w-]*+){{2,4}}))", re.ASCII
)
_ARMOUR_BEFORE = re.compile(rf"-----BEGIN [A-Z0-9 ]+-----{_BREAK}*\Z")
_ARMOUR_AFTER = re.compile(rf"=*(?:{_BREAK}*-----END [A-Z0-9 ]+-----)?")
# A single pass of this regex in Arrow rules out the many texts that cannot contain a secret.
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{_SECRET_KEYWORDS})",
        "AKIA",
        "[0-9a-f]{16}",
        _BASE64_KEY_START,
        _HEX_KEY_START,
    ]
    + [rf"{_TOKEN_START}[A-Za-z0-9_-]*\.[A-Za-z0-9_-]*\."]
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the secrets in each document's full text, in one scan and without a shuffle.

    Null and empty texts have no spans. Each input row produces one output row, so null and
    duplicate IDs pass through. Spans of different kinds may overlap; those with the same start
    are ordered as in ``PATTERN_KINDS``, with validated keys and tokens last.

    Returns:
        ``doc_id`` and ``spans``: ``kind``, ``start`` and ``end`` (exclusive) in code points.
    """
    ship_library(documents.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan(text) if text else [] for text in _prefilter_texts(texts)],
            _SPANS_TYPE,
        )

    spans = find_secret_spans(utf8(text_column))
    return documents.select(F.col(id_column).alias("doc_id"), spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, *, text_column: str = "text", marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping secrets with one marker, keeping all rows and columns.

    Texts without secrets, including null and empty ones, are unchanged. Every other text is
    copied once, regardless of how many secrets it contains.
    """
    ship_library(documents.sparkSession)

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _redact(text, marker) for text in _prefilter_texts(texts)],
            pa.string(),
        )

    return documents.withColumn(
        text_column, F.coalesce(redact_batch(utf8(text_column)), text_column)
    )


def scan(text: str) -> list[Span]:
    """Return the secret spans in a text, sorted by start offset."""
    spans = [
        *(
            ("assign", *m.span())
            for m in _ASSIGNMENT.finditer(text)
            if len(m[2]) >= _MIN_VALUE_LENGTH
        ),
        *(("access", *m.span()) for m in _ACCESS_KEY.finditer(text)),
        *(("hex", *m.span()) for m in _LONG_HEX.finditer(text)),
        *_keys(text),
        *_tokens(text),
    ]
    return sorted(spans, key=lambda span: span[1])


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text decoded if it may contain a secret, and None otherwise."""
    for index, is_candidate in enumerate(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield texts[index].as_py().decode(errors="replace") if is_candidate else None


def _redact(text: str, marker: str) -> str | None:
    """Return the text with its secrets replaced by ``marker``, or None if it has none."""
    safe_parts, last_end = [], 0
    for _, start, end in scan(text):
        if start >= last_end:
            safe_parts.append(text[last_end:start])
        last_end = max(last_end, end)
    return marker.join([*safe_parts, text[last_end:]]) if safe_parts else None


def _tokens(text: str) -> Iterator[Span]:
    for candidate in _TOKEN.finditer(text):
        parts = (candidate[0] + candidate[1]).split(".")
        if detection := detect_jwt(parts):
            kind, part_count = detection
            yield kind, candidate.start(), candidate.start() + len(
                ".".join(parts[:part_count])
            )


def _keys(text: str) -> Iterator[Span]:
    """Yield the spans of validated private keys, including any PEM header and footer."""
    for start_pattern, chunk_pattern, bits_per_digit in _ENCODINGS:
        pos = 0
        while candidate := start_pattern.search(text, pos):
            start = candidate.start()
            pos = candidate.start() + 1
            if detection := _confirm_key(text, start, chunk_pattern, bits_per_digit):
                kind, pos = detection
                pem_header = _ARMOUR_BEFORE.search(text, max(0, start - 100), start)
                yield kind, (
                    pem_header.start() if pem_header else start
                ), _ARMOUR_AFTER.match(text, pos).end()


def _confirm_key(
    text: str, start: int, chunk_pattern: re.Pattern, bits_per_digit: int
) -> tuple[str, int] | None:
    """Decode the candidate key at ``start``; return its kind and end offset, or None if invalid."""

    def read_bytes(size: int) -> tuple[bytes, int]:
        remaining = -(-size * 8 // bits_per_digit)
        chunks = []
        pos = start
        while remaining and (match := chunk_pattern.match(text, pos)):
            chunks.append(match[1][:remaining])
            remaining = remaining - len(chunks[-1])
            pos = match.start(1) + len(chunks[-1])
        digits = "".join(chunks)
        return (
            decode_base64(digits)
            if bits_per_digit == 6
            else bytes.fromhex(digits[: len(digits) & ~1])
        ), pos

    data = read_bytes(estimate_key_size(read_bytes(16)[0]))[0]
    if data.startswith(PEM_START):
        nested_keys = (
            (kind, end)
            for kind, begin, end in _keys(data.decode("latin-1"))
            if begin == 0
        )
        key = next(nested_keys, None)
    else:
        key = detect_private_key(data)
    return key and (key[0], read_bytes(key[1])[1])

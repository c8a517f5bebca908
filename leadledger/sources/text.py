"""Lossless readers and writers for spreadsheet-compatible CSV and JSON Lines.

In CSV, null is an empty field and an empty string is ``""``. Fields with commas, quotes or line
breaks are quoted, with embedded quotes doubled. Spaces and backslashes are preserved.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the file size: multiline CSV is not splittable, and spreadsheets are limited to just
# over a million rows.
ROWS_PER_FILE = 1_000_000

# Gzip files are not splittable either, so each is read by a single task.
ROWS_PER_GZIP_FILE = 250_000

# Without a BOM, spreadsheets decode UTF-8 files with the system encoding and garble Hangul.
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to U+0000, which is then dropped when it follows a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": _TIME_FORMAT,
}
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV to a new directory. Reading the files in name order preserves the row order."""
    rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def write_spreadsheet_csv(rows: DataFrame, folder: str, headers: Sequence[str]) -> None:
    """Write CSV with the given headers and a UTF-8 byte order mark."""
    write_csv(rows.toDF(BYTE_ORDER_MARK + headers[0], *headers[1:]), folder)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, check_headers: bool = False
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position and failing on malformed rows.

    With ``check_headers``, also fail if a file's header does not match the schema.
    """
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=not check_headers,
        # Spark maps empty fields to this sentinel and the sentinel to null. The default,
        # an empty string, would turn a quoted "" into null as well.
        nullValue=uuid4().hex,
    ).csv(folder, schema=schema)


def read_headers(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names from the header of a directory's first CSV file."""
    return spark.read.options(**_CSV_OPTIONS).csv(folder).columns


def write_json_lines(rows: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write JSON Lines to a new directory.

    Every line repeats the column names, so uncompressed files are many times the table's size.
    With ``compressed``, files are gzipped and capped in row count to allow parallel reads.
    """
    writer = rows.write.options(timestampNTZFormat=_TIME_FORMAT, ignoreNullFields=False)
    if compressed:
        writer = writer.options(**_FAST_GZIP, maxRecordsPerFile=ROWS_PER_GZIP_FILE)
    writer.json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, failing on malformed records.

    Unlike multiline CSV, a large uncompressed file can be split across tasks.
    """
    return spark.read.options(mode="FAILFAST").json(folder, schema=schema)


def read_json_names(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the field names of a directory's first JSON record, or None if it has no records."""
    first_row = spark.read.text(folder).filter("trim(value) <> ''").first()
    return list(json.loads(first_row.value)) if first_row else None

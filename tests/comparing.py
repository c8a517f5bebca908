"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from leadledger.sources.catalog import SPECS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    conn = duckdb.connect()
    for name in SPECS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
    return conn


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by a null-safe key that ignores floats."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result.

    Row order is checked only if the query ends with an ``ORDER BY`` line. Returns the row count.
    """
    with connect(folder) as conn:
        relation = conn.sql(sql)
        types = [SPARK_TYPES[str(column_type)] for column_type in relation.types]
        assert df.dtypes == list(zip(relation.columns, types, strict=True))
        expected = relation.fetchall()
    actual = [tuple(row) for row in df.collect()]
    if not re.search(r"\nORDER BY [^\n]*\s*$", sql):
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return len(actual)

"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadledger.sources import files
from leadledger.sources.catalog import BOOLEAN, SPECS


def at(text: str) -> datetime:
    """Parse ``MM-DD`` and an optional time of day as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file, filling in omitted columns.

    Booleans default to false, ``created_at`` and the extract's ``batch_date`` to fixed values,
    and all other columns to null.
    """
    spec = SPECS[table]
    defaults = {field.name: False for field in spec.fields if field.type == BOOLEAN}
    if table == "counsel_extract":
        defaults |= {
            "batch_date": date(2026, 1, 2),
            "created_at": "2024-01-01 00:00:00",
        }
    else:
        defaults |= {"created_at": at("01-01")}
    records = [defaults | row for row in rows]
    assert all(set(record) <= set(spec.columns) for record in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder``, leaving unspecified tables empty."""
    for name in SPECS:
        write_rows(folder / f"{name}.parquet", name, tables.pop(name, ()))
    assert not tables
    return str(folder)


@contextmanager
def stopping_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between a table's write and its commit, and assert that the block raises.

    The first ``after`` commits to that table succeed.
    """
    original_move = files.move
    allowed_commits = iter(range(after))

    def move_or_fail(spark: SparkSession, path: str, target: str) -> None:
        is_commit = f"/{table}/_versions/" in target or target.endswith(f"/{table}")
        if is_commit and path.endswith("draft") and next(allowed_commits, None) is None:
            raise RuntimeError("stopped on purpose")
        original_move(spark, path, target)

    with patch.object(files, "move", move_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield

"""Appending to an insert-only table so that no key is ever stored twice."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions.times import (
    day_of,
    in_dates,
    month_start,
    timestamp_ntz_literal,
)
from leadledger.sources.store import CommitMetadata, StoredTable

MONTH_COLUMN = "created_month"
HIGH_WATER_MARK_KEY = "high_water_mark"


def with_month(rows: DataFrame) -> DataFrame:
    """Add the column by which insert-only tables are partitioned."""
    return rows.withColumn(MONTH_COLUMN, month_start("created_at"))


def high_water_mark(table: StoredTable) -> datetime | None:
    """The latest time that the table's loads have reached, if any has noted one."""
    mark = table.notes().get(HIGH_WATER_MARK_KEY)
    return datetime.fromisoformat(mark) if mark else None


def build_high_water_mark_metadata(
    table: StoredTable, *reached: datetime | None
) -> CommitMetadata:
    """The note that moves a table's mark up to the latest of some times. It never moves back."""
    marks = [mark for mark in (high_water_mark(table), *reached) if mark]
    return {HIGH_WATER_MARK_KEY: max(marks).isoformat()} if marks else {}


def collect_distinct_dates(rows: DataFrame, *times: Column) -> list[date]:
    """The distinct days of some times of all rows. The calendar bounds their number."""
    days = rows.select(F.explode(F.array(*map(day_of, times))).alias("day"))
    return days.agg(F.collect_set("day")).first()[0]


def created_on(table: StoredTable, days: Collection[date]) -> DataFrame:
    """The stored rows created on one of some days; only the months of those are read."""
    months = {str(day.replace(day=1)) for day in days}
    first = datetime.combine(min(days), time.min)
    last = datetime.combine(max(days), time.max)
    # The range lets the reader skip files within a month, which the list of days cannot.
    in_range = F.col("created_at").between(
        timestamp_ntz_literal(first), timestamp_ntz_literal(last)
    )
    rows = table.read(partitions=months.__contains__).drop(MONTH_COLUMN)
    return rows.filter(in_range & in_dates("created_at", days))


def append_new_rows(
    table: StoredTable,
    rows: DataFrame,
    key: str,
    notes: CommitMetadata | None = None,
    whole_days: bool = False,
) -> StoredTable:
    """Append one copy of each row whose key the table lacks, and move its high-water mark.

    Rows with one key are copies, so they also share their ``created_at``. Only the stored rows of
    the days that occur in ``rows`` are searched, however late a copy comes.

    Args:
        whole_days: ``rows`` hold about all rows of their days, unlike a stream's batch. It would
            then save nothing to read them once more and narrow the stored keys down to theirs.
    """
    days, latest = rows.agg(
        F.collect_set(day_of("created_at")), F.max("created_at")
    ).first()
    fresh = rows.dropDuplicates([key])
    if days and table.exists():
        stored = created_on(table, days).select(key)
        if not whole_days:
            # In this order a small batch can be broadcast, so the stored keys are not shuffled.
            stored = stored.join(rows.select(key).distinct(), key, "left_semi")
        fresh = fresh.join(stored, key, "left_anti").select(*rows.columns)
    return table.append(
        with_month(fresh),
        MONTH_COLUMN,
        {**(notes or {}), **build_high_water_mark_metadata(table, latest)},
    )

"""Derive SCD Type 2 validity intervals from row versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.basics import coalesce_zero
from leadledger.functions.times import day_of


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Add ``version_no``, ``valid_to`` and ``is_current`` to rows unique by key and ``valid_from``.

    Versions are sorted within each day. Only daily counts and earliest timestamps are combined
    across days, so even a very frequently updated key is distributed over many tasks.
    """
    dated_versions = versions.withColumn("_day", day_of("valid_from"))
    key_window = Window.partitionBy(key).orderBy("_day")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_summary = (
        dated_versions.groupBy(key, "_day")
        .agg(F.count("*").alias("versions"), F.min("valid_from").alias("first_from"))
        .select(
            key,
            "_day",
            coalesce_zero(F.sum("versions").over(preceding_window)).alias("_earlier"),
            F.lead("first_from").over(key_window).alias("_next_day_from"),
        )
    )
    day_window = Window.partitionBy(key, "_day").orderBy("valid_from")
    return (
        dated_versions.join(daily_summary, [key, "_day"])
        .withColumns(
            {
                "version_no": (
                    F.col("_earlier") + F.row_number().over(day_window)
                ).cast("int"),
                "valid_to": F.coalesce(
                    F.lead("valid_from").over(day_window), "_next_day_from"
                ),
            }
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop("_day", "_earlier", "_next_day_from")
    )

"""Point-in-time label lookups against the code table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.config import Policy
from leadledger.functions.basics import is_live, is_true
from leadledger.functions.labels import insurer_label
from leadledger.functions.times import day_of
from leadledger.operators.frames import join_many_to_one
from leadledger.sources.tables import Tables


def with_dictionary_label(
    df: DataFrame,
    code_table: DataFrame,
    *,
    name: str,
    group: str,
    code: str,
    day: Column,
) -> DataFrame:
    """Add the label for ``code`` effective on ``day``, falling back to the code itself.

    Only active, non-deleted entries with a name apply. Their date ranges are inclusive, and a null
    bound is open-ended. If several match, the latest start date takes precedence, then the highest
    ID, then the greatest name. Each code's few entries are collected into one sorted array to
    avoid join fan-out.
    """
    entry = F.struct("active_start_dt", "code_id", "common_code_name", "active_end_dt")
    is_eligible = (
        is_true("is_active")
        & is_live("is_delete")
        & F.col("common_code_name").isNotNull()
    )
    entries = (
        code_table.filter((F.col("group_code") == group) & is_eligible)
        .groupBy(F.col("common_code").alias(code))
        .agg(F.sort_array(F.collect_set(entry), asc=False).alias("_entries"))
    )

    def is_effective(entry: Column) -> Column:
        return ~is_true(day < entry["active_start_dt"]) & ~is_true(
            day > entry["active_end_dt"]
        )

    effective_entry = F.get(F.filter("_entries", is_effective), 0)
    joined = join_many_to_one(df, entries, code, "left")
    return joined.withColumn(
        name, F.coalesce(effective_entry["common_code_name"], code)
    ).drop("_entries")


def with_insurer_names(
    vehicles: DataFrame, tables: Tables, policy: Policy
) -> DataFrame:
    """Add ``new_insurer`` and ``old_insurer`` to vehicles, using the policy's label source."""
    for name, code in (
        ("new_insurer", "join_insurer_code"),
        ("old_insurer", "exist_insurer_code"),
    ):
        if policy.code_table_labels:
            lookup_kwargs = {
                "name": name,
                "group": "INSURER",
                "code": code,
                "day": day_of("created_at"),
            }
            vehicles = with_dictionary_label(
                vehicles, tables["common_code"], **lookup_kwargs
            )
        else:
            vehicles = vehicles.withColumn(name, insurer_label(code))
    return vehicles

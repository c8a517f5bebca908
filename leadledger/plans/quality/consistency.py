"""Consistency checks for denormalized data in the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import case_when, is_live, is_true
from leadledger.operators.frames import join_many_to_one, union_all
from leadledger.operators.lifecycle import LOG_ORDER, transform_status_histories
from leadledger.operators.sequences import with_neighbours
from leadledger.sources.catalog import ESTIMATES, LEDGER, STATUS_LOG, TableSpec
from leadledger.sources.tables import Source, open_tables

RENEWAL_CHANNEL = "RENEWAL"


def check_copied_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows whose denormalized customer or counsel ID differs from the parent row's."""
    tables = open_tables(spark, source)
    counsels = tables["counsel_application"]
    vehicles = tables["counsel_vehicle"]
    request_vehicles = join_many_to_one(
        tables["comparison_request_vehicle"]
        .select("request_vehicle_id", "request_id")
        .distinct(),
        tables["comparison_request"],
        "request_id",
    )

    def find_mismatches(
        check_name: str,
        spec: TableSpec,
        join_key: str,
        parent_df: DataFrame,
        id_col: str,
    ) -> DataFrame:
        stored_df = (
            tables[spec.name]
            .select(spec.key, id_col, join_key)
            .toDF("row_id", "stored_id", join_key)
        )
        expected_df = parent_df.select(join_key, F.col(id_col).alias("expected_id"))
        return (
            join_many_to_one(
                stored_df.distinct() if spec.insert_only else stored_df,
                expected_df,
                join_key,
            )
            .filter(F.col("stored_id") != F.col("expected_id"))
            .select(
                F.lit(check_name).alias("check_name"),
                "row_id",
                "stored_id",
                "expected_id",
            )
        )

    checks = [
        ("log_customer", STATUS_LOG, "counsel_id", counsels, "customer_id"),
        ("ledger_customer", LEDGER, "counsel_id", counsels, "customer_id"),
        ("ledger_counsel", LEDGER, "counsel_vehicle_id", vehicles, "counsel_id"),
        (
            "estimate_counsel",
            ESTIMATES,
            "request_vehicle_id",
            request_vehicles,
            "counsel_id",
        ),
    ]
    return union_all(find_mismatches(*check) for check in checks)


def check_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return counsels whose status history has a gap or does not end in their current status.

    A gap, or *break*, is a log row whose previous status differs from the prior row's new status.
    """
    tables = open_tables(spark, source)
    status_log = tables["counsel_status_log"].select(
        "counsel_id", *LOG_ORDER, "previous_counsel_status", "new_counsel_status"
    )
    transitions = transform_status_histories(
        status_log, with_neighbours, "new_counsel_status"
    )
    matches_previous = F.col("previous.value").eqNullSafe(
        F.col("previous_counsel_status")
    )
    is_break = F.col("previous").isNotNull() & ~matches_previous
    final_status = F.when(F.col("next").isNull(), F.col("new_counsel_status"))
    history_summaries = transitions.groupBy("counsel_id").agg(
        F.max(final_status).alias("last_logged_status"),
        F.count("*").alias("log_count"),
        F.count_if(is_break).alias("break_count"),
        F.min(F.when(is_break, F.struct(*LOG_ORDER)))["log_id"].alias(
            "first_break_log_id"
        ),
    )
    status_matches = F.col("last_logged_status").eqNullSafe(F.col("counsel_status"))
    # The summaries are already sorted by counsel, and a sort-merge join avoids loading all
    # counsels into a task's memory.
    return (
        tables["counsel_application"]
        .hint("merge")
        .join(history_summaries, "counsel_id")
        .filter(~status_matches | (F.col("break_count") > 0))
        .select(
            "counsel_id",
            "counsel_status",
            "last_logged_status",
            status_matches.alias("status_agrees"),
            "log_count",
            "break_count",
            "first_break_log_id",
        )
    )


def check_renewal_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate the renewal flag, renewal channel and reference to the original counsel.

    Return one row per combination, with its count and share of non-deleted counsels.
    """
    counsels = open_tables(spark, source)["counsel_application"]
    join_key = "renewal_origin_counsel_id"
    counts_by_origin = (
        counsels.filter(is_live())
        .groupBy(
            is_true("is_renewal").alias("flagged_renewal"),
            F.col("channel_path").eqNullSafe(RENEWAL_CHANNEL).alias("renewal_channel"),
            join_key,
        )
        .count()
    )
    origin_ids = counsels.select(
        F.col("counsel_id").alias(join_key), F.lit(True).alias("found")
    )
    origin_status = case_when(
        [(F.col(join_key).isNull(), "none"), (F.col("found"), "found")], "missing"
    )
    combinations = (
        counts_by_origin.join(origin_ids, join_key, "left")
        .groupBy("flagged_renewal", "renewal_channel", origin_status.alias("origin"))
        .agg(F.sum("count").alias("counsel_count"))
    )
    total_count = counsels.filter(is_live()).agg(F.count("*")).scalar()
    return combinations.withColumn("share", F.col("counsel_count") / total_count)

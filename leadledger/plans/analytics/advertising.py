"""Statements and reconciliations of members' advertising credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.basics import case_when, coalesce_zero, total
from leadledger.functions.times import explode_months, month_start
from leadledger.operators.credit import is_credited, with_active_vehicles
from leadledger.operators.frames import join_many_to_one
from leadledger.operators.ledger import (
    account_aggregates,
    filter_completed_entries,
    movement,
)
from leadledger.operators.lifecycle import contracts
from leadledger.operators.sequences import with_running_total
from leadledger.sources.tables import Source, open_tables

# Entry ids are unique, so a block of 2^14 ids contains at most that many entries per member.
ID_BLOCK_BITS = 14


def ledger_balance_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each member's running balance over completed entries in entry id order.

    ``drift`` is the stored balance minus the recomputed balance, and ``first_drift`` flags each
    member's first entry where the two differ.
    """
    entries = filter_completed_entries(
        open_tables(spark, source)["ad_point_transactions"]
    ).select("id", "user_id", movement().alias("movement"), "remaining_amount")
    block = F.shiftright("id", ID_BLOCK_BITS)
    replayed = with_running_total(
        entries, "replayed_balance", "movement", ["user_id"], ["id"], block
    ).withColumn("drift", F.col("remaining_amount") - F.col("replayed_balance"))
    first_drifts = (
        replayed.filter(F.col("drift") != 0)
        .groupBy("user_id")
        .agg(F.min("id").alias("first_id"))
    )
    return join_many_to_one(replayed, first_drifts, "user_id", "left").select(
        *entries.columns,
        "replayed_balance",
        "drift",
        F.col("id").eqNullSafe(F.col("first_id")).alias("first_drift"),
    )


def ledger_monthly_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Build monthly statements for each member, from their first completed entry to their last.

    The closing balance is the balance stored on the entry with the highest id to date, and is
    forward-filled through months without entries.
    """
    entries = filter_completed_entries(
        open_tables(spark, source)["ad_point_transactions"]
    )
    member_window = Window.partitionBy("user_id").orderBy("month")
    active_months = (
        entries.groupBy("user_id", month_start("created_at").alias("month"))
        .agg(*account_aggregates())
        .withColumn(
            "closing",
            coalesce_zero(
                F.max_by("remaining_amount", "last_entry_id").over(member_window)
            ),
        )
        .withColumns(
            {
                "opening": coalesce_zero(F.lag("closing").over(member_window)),
                "until": F.coalesce(
                    F.add_months(F.lead("month").over(member_window), -1), "month"
                ),
            }
        )
    )
    is_gap_month = F.col("statement_month") > F.col("month")
    return active_months.withColumn(
        "statement_month", explode_months("month", "until")
    ).select(
        "user_id",
        "statement_month",
        F.when(is_gap_month, 0).otherwise(F.col("entry_count")).alias("entry_count"),
        F.when(is_gap_month, F.col("closing"))
        .otherwise(F.col("opening"))
        .alias("opening_balance"),
        F.when(is_gap_month, 0).otherwise(F.col("accrued")).alias("accrued"),
        F.when(is_gap_month, 0).otherwise(F.col("withdrawn")).alias("withdrawn"),
        F.col("closing").alias("closing_balance"),
    )


def accrual_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicles whose automatic accruals do not match their earned credit.

    ``finding`` is ``unearned``, ``missing``, ``repeated`` or ``wrong_member``. Rejected entries
    and event bonuses do not count as accruals, and accrual amounts are not validated.
    """
    tables = open_tables(spark, source)
    signed = contracts(tables["counsel_application"], tables["counsel_status_log"])
    expected_accruals = (
        with_active_vehicles(
            signed.filter(F.col("user_id").isNotNull()), tables["counsel_vehicle"]
        )
        .filter(is_credited())
        .select("counsel_vehicle_id", F.col("user_id").alias("due_user_id"))
    )
    actual_accruals = (
        tables["ad_point_transactions"]
        .filter(
            (F.col("type") == codes.ACCRUAL)
            & (F.col("source") == codes.SYSTEM_SOURCE)
            & F.col("status").isin(codes.ENTRY_PENDING, codes.ENTRY_COMPLETED)
        )
        .groupBy("counsel_vehicle_id")
        .agg(
            F.count("*").alias("accrual_count"),
            total("amount").alias("accrued_amount"),
            F.min("user_id").alias("paid_user_id"),
        )
    )
    finding = case_when(
        [
            (F.col("due_user_id").isNull(), "unearned"),
            (F.col("accrual_count").isNull(), "missing"),
            (F.col("accrual_count") > 1, "repeated"),
            (F.col("paid_user_id") != F.col("due_user_id"), "wrong_member"),
        ]
    )
    return (
        expected_accruals.join(actual_accruals, "counsel_vehicle_id", "full")
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            "counsel_vehicle_id",
            "finding",
            "due_user_id",
            "accrual_count",
            "accrued_amount",
        )
        .fillna(0, ["accrual_count", "accrued_amount"])
    )

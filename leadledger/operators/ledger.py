"""Filters and aggregations for the ledger of members' advertising credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.basics import lookup, coalesce_zero, total


def filter_completed_entries(ledger: DataFrame) -> DataFrame:
    """Return completed entries; pending and rejected entries do not affect balances."""
    return ledger.filter(F.col("status") == codes.ENTRY_COMPLETED)


def movement() -> Column:
    """Return an entry's signed amount, or 0 for an unknown type or a null amount."""
    return coalesce_zero(
        lookup("type", {codes.ACCRUAL: 1, codes.WITHDRAWAL: -1}) * F.col("amount")
    )


def account_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize an account's completed entries.

    The balance is not recomputed. It is the value the application stored on the entry with
    the highest id, which is not always the entry with the latest timestamp.
    """
    return [
        F.count("*").alias("entry_count"),
        F.max("id").alias("last_entry_id"),
        F.max_by("remaining_amount", "id").alias("remaining_amount"),
        total("amount", F.col("type") == codes.ACCRUAL).alias("accrued"),
        total("amount", F.col("type") == codes.WITHDRAWAL).alias("withdrawn"),
    ]


def summarize_ad_accounts(ledger: DataFrame) -> DataFrame:
    """Aggregate completed entries per ``user_id``. Supports streaming DataFrames."""
    return (
        filter_completed_entries(ledger).groupBy("user_id").agg(*account_aggregates())
    )


def ad_balances(ledger: DataFrame) -> DataFrame:
    """Return each member's advertising balance and lifetime spend (total withdrawals)."""
    return summarize_ad_accounts(ledger).select(
        "user_id",
        "entry_count",
        "last_entry_id",
        coalesce_zero("remaining_amount").alias("ad_balance"),
        F.col("withdrawn").alias("ad_spend"),
    )

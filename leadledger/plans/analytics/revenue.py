"""Revenue analytics: contracts and premium by month, channel, insurer and manager."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.basics import is_live, lookup, total
from leadledger.functions.labels import channel_label, insurer_label
from leadledger.functions.times import interval_literal, month_start
from leadledger.operators.credit import with_vehicle_totals, with_active_vehicles
from leadledger.operators.lifecycle import contracts, is_signed, with_deal_time
from leadledger.operators.population import (
    managers_differ,
    reportable_deals,
    with_manager,
)
from leadledger.plans.reports.contracts import get_reportable_contracts
from leadledger.sources.tables import Source, open_tables

EARLY_CANCELLATION_WINDOW = timedelta(days=30)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 2_000

_SUM_COLUMNS = ("vehicle_count", "premium", "credited_premium")


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reportable contracts and premium by deal month, channel and insurer.

    Includes subtotals; ``level`` gives each row's grain: ``month``, ``channel`` or ``insurer``.
    """
    tables = open_tables(spark, source)
    deals = (
        get_reportable_contracts(tables)
        .filter(F.col("deal_at").isNotNull())
        .select("counsel_id", "deal_at", "channel_path", "join_insurer_code")
    )
    base_totals = (
        with_vehicle_totals(deals, tables["counsel_vehicle"])
        .filter(F.col("vehicle_count") > 0)
        .groupBy(
            month_start("deal_at").alias("deal_month"),
            channel_label().alias("channel"),
            insurer_label("join_insurer_code").alias("new_insurer"),
        )
        .agg(
            F.count("*").alias("contract_count"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    group_cols = ["deal_month", "channel", "new_insurer"]
    measure_cols = ["contract_count", *_SUM_COLUMNS]
    level = lookup(
        F.grouping_id(), {0b000: "insurer", 0b001: "channel", 0b011: "month"}
    )
    return (
        base_totals.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measure_cols))
        .select("level", *group_cols, *measure_cols)
    )


def revenue_double_count_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize completed contracts whose payout-pending and completion months differ.

    A report that moves the deal date on completion would double-count their premium.
    """
    tables = open_tables(spark, source)
    cross_month_contracts = (
        contracts(tables["counsel_application"], tables["counsel_status_log"])
        .filter(F.col("counsel_status") == codes.COMPLETED)
        .select(
            "counsel_id",
            "is_renewal",
            month_start("pending_at").alias("pending_month"),
            month_start("join_completed_at").alias("completed_month"),
        )
        .filter(F.col("pending_month") != F.col("completed_month"))
    )
    premiums = (
        tables["counsel_vehicle"]
        .filter(is_live())
        .groupBy("counsel_id")
        .agg(F.sum("contract_amount").alias("premium"))
    )
    return (
        cross_month_contracts.join(premiums, "counsel_id", "left")
        .groupBy("pending_month", "completed_month")
        .agg(
            F.count("*").alias("contract_count"),
            F.count_if("is_renewal").alias("renewal_count"),
            total("premium").alias("premium"),
        )
    )


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue cancelled after month-end close, by deal month and cancellation month.

    Contracts are defined by current status, so a cancellation retroactively reduces the deal
    month's revenue. This reconciles the originally reported totals with the current ones.
    """
    tables = open_tables(spark, source)
    counsels = tables["counsel_application"]
    cancelled_counsels = counsels.filter(
        is_live() & (F.col("counsel_status") == codes.CANCELLED)
    )
    restated_deals = (
        reportable_deals(
            with_deal_time(cancelled_counsels, tables["counsel_status_log"]), tables
        )
        .select(
            "counsel_id",
            "join_insurer_code",
            month_start("deal_at").alias("deal_month"),
            month_start("cancelled_at").alias("cancelled_month"),
        )
        .filter(F.col("cancelled_month") > F.col("deal_month"))
    )
    return (
        with_vehicle_totals(restated_deals, tables["counsel_vehicle"])
        .filter(F.col("vehicle_count") > 0)
        .groupBy("deal_month", "cancelled_month")
        .agg(
            F.count("*").alias("contract_count"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )


def cancellation_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of deals that are currently cancelled, by deal month and insurer.

    ``early_count`` counts cancellations within 30 days of the deal.
    """
    tables = open_tables(spark, source)
    is_cancelled = F.col("counsel_status") == codes.CANCELLED
    ever_signed = tables["counsel_application"].filter(
        is_live() & (is_signed() | is_cancelled)
    )
    deal_at = F.col("deal_at")
    is_early = F.col("cancelled_at").between(
        deal_at, deal_at + interval_literal(EARLY_CANCELLATION_WINDOW)
    )
    return (
        with_deal_time(ever_signed, tables["counsel_status_log"])
        .filter(F.col("has_log") & deal_at.isNotNull())
        .groupBy(
            month_start(deal_at).alias("deal_month"),
            insurer_label("join_insurer_code").alias("new_insurer"),
        )
        .agg(
            F.count("*").alias("signed_count"),
            F.count_if(is_cancelled).alias("cancelled_count"),
            F.count_if(is_cancelled & is_early).alias("early_count"),
        )
        .withColumn(
            "cancellation_rate", F.col("cancelled_count") / F.col("signed_count")
        )
    )


def manager_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank managers by credited premium within each month; ties share a rank.

    ``mismatch_count`` counts contracts closed for another manager's member.
    """
    tables = open_tables(spark, source)
    deals = (
        with_manager(get_reportable_contracts(tables), tables, "member_manager")
        .filter(F.col("deal_at").isNotNull() & F.col("counsel_manager_exists"))
        .select(
            "counsel_id",
            "join_insurer_code",
            month_start("deal_at").alias("deal_month"),
            F.col("counsel_manager_id").alias("manager_id"),
            F.col("counsel_manager").alias("manager_name"),
            managers_differ().alias("mismatch"),
        )
    )
    rank_window = Window.partitionBy("deal_month").orderBy(F.desc("credited_premium"))
    return (
        with_vehicle_totals(deals, tables["counsel_vehicle"])
        .filter(F.col("vehicle_count") > 0)
        .groupBy("deal_month", "manager_id", "manager_name")
        .agg(
            F.count("*").alias("contract_count"),
            F.count_if("mismatch").alias("mismatch_count"),
            F.sum("credited_premium").alias("credited_premium"),
        )
        .withColumn("premium_rank", F.rank().over(rank_window))
    )


def insurer_switch_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count reportable contract vehicles by old and new insurer, with shares per old insurer."""
    tables = open_tables(spark, source)
    old_insurer_total = F.sum("vehicle_count").over(Window.partitionBy("old_insurer"))
    return (
        with_active_vehicles(
            get_reportable_contracts(tables), tables["counsel_vehicle"]
        )
        .filter(
            F.col("exist_insurer_code").isNotNull()
            & F.col("join_insurer_code").isNotNull()
        )
        .groupBy(
            insurer_label("exist_insurer_code").alias("old_insurer"),
            insurer_label("join_insurer_code").alias("new_insurer"),
        )
        .agg(F.count("*").alias("vehicle_count"), total("premium").alias("premium"))
        .withColumn("share_of_old", F.col("vehicle_count") / old_insurer_total)
    )


def approx_premium_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate p50, p90 and p99 contract premiums by insurer and vehicle type."""
    tables = open_tables(spark, source)
    signed_contracts = contracts(
        tables["counsel_application"], tables["counsel_status_log"]
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "premium", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        with_active_vehicles(signed_contracts, tables["counsel_vehicle"])
        .filter(F.col("premium").isNotNull())
        .groupBy(
            insurer_label("join_insurer_code").alias("new_insurer"), "vehicle_type"
        )
        .agg(
            F.count("*").alias("vehicle_count"),
            F.min("premium").alias("min_premium"),
            F.max("premium").alias("max_premium"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )

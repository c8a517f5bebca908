"""Lead analytics: conversion funnel, status history and distinct customer counts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.basics import SKETCH_PRECISION, is_live, total
from leadledger.functions.labels import channel_label, counsel_kind_label
from leadledger.functions.times import explode_months, month_start, seconds_between
from leadledger.operators.frames import join_many_to_one
from leadledger.operators.lifecycle import (
    LOG_ORDER,
    transform_status_histories,
    is_contract,
)
from leadledger.operators.quantiles import exact_quantiles
from leadledger.operators.sequences import runs
from leadledger.sources.files import materialize
from leadledger.sources.tables import Source, open_tables

FUNNEL_STAGES = {
    "quoted_count": codes.QUOTING,
    "pending_count": codes.PENDING,
    "completed_count": codes.COMPLETED,
    "cancelled_count": codes.CANCELLED,
}


def counsel_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-deleted leads reaching each funnel stage, by lead month, channel and counsel kind.

    Only logged stages are counted; skipped stages are not inferred.
    """
    tables = open_tables(spark, source)
    status = F.col("new_counsel_status")
    stage_flags = (
        tables["counsel_status_log"]
        .groupBy("counsel_id")
        .agg(
            *(
                F.bool_or(status == code).alias(stage)
                for stage, code in FUNNEL_STAGES.items()
            )
        )
        .withColumn("has_log", F.lit(True))
    )
    return (
        tables["counsel_application"]
        .filter(is_live())
        .join(stage_flags, "counsel_id", "left")
        .groupBy(
            month_start("created_at").alias("lead_month"),
            channel_label().alias("channel"),
            counsel_kind_label().alias("counsel_kind"),
        )
        .agg(
            F.count("*").alias("lead_count"),
            *(F.count_if(stage).alias(stage) for stage in FUNNEL_STAGES),
            F.count_if(is_contract()).alias("contract_count"),
        )
        .withColumn("conversion_rate", F.col("contract_count") / F.col("lead_count"))
    )


def status_dwell_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize time in each status for non-deleted new and renewal counsels, with exact quantiles.

    An interval ends only when the status changes, so calls and memos do not split it. A counsel's
    last interval is open-ended and has a null duration.
    """
    tables = open_tables(spark, source)
    status_log = (
        tables["counsel_status_log"]
        .select("counsel_id", *LOG_ORDER, F.col("new_counsel_status").alias("status"))
        .filter(F.col("status").isNotNull())
    )
    status_intervals = transform_status_histories(status_log, runs, "status").select(
        "counsel_id",
        "status",
        seconds_between("started_at", "ended_at").alias("seconds"),
    )
    # Force a sort-merge join: after column pruning, Spark would broadcast millions of counsels.
    counsels = tables["counsel_application"].filter(is_live()).hint("merge")
    duration_counts = materialize(
        join_many_to_one(status_intervals, counsels, "counsel_id")
        .groupBy(counsel_kind_label().alias("counsel_kind"), "status", "seconds")
        .count(),
        "stay-lengths",
    )

    group_cols = ["counsel_kind", "status"]
    is_closed = F.col("seconds").isNotNull()
    total_seconds = F.sum(F.col("seconds").cast("decimal(18,0)") * F.col("count")).cast(
        "double"
    )
    summary = duration_counts.groupBy(*group_cols).agg(
        total("count", is_closed).alias("closed_stays"),
        total("count", ~is_closed).alias("open_stays"),
        F.try_divide(total_seconds, total("count", is_closed)).alias("mean_seconds"),
    )
    percentiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    quantiles = exact_quantiles(
        duration_counts.filter(is_closed), group_cols, "seconds", percentiles
    )
    return summary.join(quantiles, group_cols, "left")


def month_end_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct month-end counsel counts per status from the status log.

    Counsels with the same status and month range are pre-aggregated before exploding by month,
    which avoids one row per counsel for every month without a change.
    """
    status_log = open_tables(spark, source)["counsel_status_log"]
    latest_record = F.max(F.struct(*LOG_ORDER, "new_counsel_status"))
    next_log_month = F.lead("since").over(
        Window.partitionBy("counsel_id").orderBy("since")
    )
    interval_counts = materialize(
        status_log.groupBy("counsel_id", month_start("created_at").alias("since"))
        .agg(latest_record["new_counsel_status"].alias("status"))
        .withColumn("until", F.add_months(next_log_month, -1))
        .groupBy("status", "since", "until")
        .count(),
        "status-spells",
    )
    latest_month = interval_counts.agg(F.max("since")).scalar()
    return (
        interval_counts.withColumn("until", F.coalesce("until", latest_month))
        .withColumn("report_month", explode_months("since", "until"))
        .groupBy("report_month", "status")
        .agg(F.sum("count").alias("counsel_count"))
    )


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per channel by month, by year and overall.

    Counsels are scanned once. Yearly and overall estimates merge the monthly HyperLogLog sketches.
    """
    counsels = open_tables(spark, source)["counsel_application"].filter(is_live())
    monthly_sketches = counsels.groupBy(
        channel_label().alias("channel"), month_start("created_at").alias("month")
    ).agg(
        F.count("*").alias("counsels"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
    )
    year, month = F.year("month"), F.month("month")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("channel", "period")
        .agg(
            F.sum("counsels").alias("counsel_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )

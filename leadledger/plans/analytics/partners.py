"""Partner member analytics: monthly rankings, cohort retention and activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger.functions.basics import is_live, is_true, total
from leadledger.functions.times import (
    day_of,
    explode_days,
    month_start,
    calendar_months_between,
)
from leadledger.operators.activity import LOOK_BACK
from leadledger.operators.credit import credited_deals
from leadledger.operators.frames import top_per_key
from leadledger.operators.lifecycle import contracts
from leadledger.operators.population import reportable_members
from leadledger.sources.files import materialize
from leadledger.sources.tables import Source, Tables, open_tables


def _get_dated_contracts(tables: Tables) -> DataFrame:
    signed_contracts = contracts(
        tables["counsel_application"], tables["counsel_status_log"]
    )
    return signed_contracts.filter(F.col("deal_at").isNotNull())


def top_members_by_month(
    spark: SparkSession, source: Source, *, places: int = 10
) -> DataFrame:
    """Return each month's top reportable members by credited premium, with their premium share."""
    tables = open_tables(spark, source)
    member_totals = (
        credited_deals(_get_dated_contracts(tables), tables["counsel_vehicle"])
        .groupBy(
            month_start("deal_at").alias("deal_month"),
            F.col("user_id").alias("member_id"),
        )
        .agg(
            F.count("*").alias("deal_count"),
            F.sum("credited_premium").alias("credited_premium"),
        )
        .join(reportable_members(tables), "member_id")
    )
    order_by = [F.desc("credited_premium"), F.desc("deal_count"), F.asc("member_id")]
    month_totals = member_totals.groupBy("deal_month").agg(
        F.sum("credited_premium").alias("of_month")
    )
    return (
        top_per_key(member_totals, ["deal_month"], order_by, places)
        .join(month_totals, "deal_month")
        .select(
            "deal_month",
            "place",
            "member_id",
            "member_name",
            "deal_count",
            "credited_premium",
            F.try_divide("credited_premium", "of_month").alias("premium_share"),
        )
    )


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly sign-up cohort with a contract, by months since sign-up."""
    tables = open_tables(spark, source)
    cohorts = tables["users"].select(
        F.col("id").alias("user_id"), month_start("created_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        _get_dated_contracts(tables)
        .groupBy("user_id", month_start("deal_at").alias("deal_month"))
        .count()
        .join(cohorts, "user_id")
        .filter(F.col("deal_month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "deal_month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_members"), F.sum("count").alias("contract_count")
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_members",
            "contract_count",
            (F.col("active_members") / F.col("cohort_size")).alias("active_share"),
        )
    )


def daily_active_members(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily active members (a deal in the previous 60 days), and members gained and lost.

    Each deal date starts an activity interval that lasts until the member's next deal, up to 60
    days. A member's intervals never overlap, so they are pre-aggregated before exploding by day.
    """
    tables = open_tables(spark, source)
    deal_dates = (
        _get_dated_contracts(tables)
        .select("user_id", day_of("deal_at").alias("dealt_on"))
        .distinct()
        .join(tables["users"].select(F.col("id").alias("user_id")), "user_id")
    )
    member_window = Window.partitionBy("user_id").orderBy("dealt_on")
    days_since_last = F.datediff("dealt_on", F.lag("dealt_on").over(member_window))
    days_until_next = F.datediff(F.lead("dealt_on").over(member_window), "dealt_on")
    intervals = deal_dates.select(
        "dealt_on",
        F.least(days_until_next, F.lit(LOOK_BACK.days)).alias("days"),
        (~is_true(days_since_last <= LOOK_BACK.days)).alias("gains"),
        (~is_true(days_until_next <= LOOK_BACK.days)).alias("loses"),
    )
    interval_counts = materialize(
        intervals.groupBy(*intervals.columns).count(), "active-spans"
    )

    day_offset = F.col("day")
    daily_counts = (
        interval_counts.withColumn(
            "day", F.explode(F.sequence(F.lit(1), F.col("days") + 1))
        )
        .groupBy(F.date_add("dealt_on", day_offset).alias("activity_date"))
        .agg(
            total("count", day_offset <= F.col("days")).alias("active_members"),
            total("count", F.col("gains") & (day_offset == 1)).alias("gained_members"),
            total("count", F.col("loses") & (day_offset > F.col("days"))).alias(
                "lost_members"
            ),
        )
    )
    bounds = interval_counts.agg(
        F.min("dealt_on").alias("first"), F.max("dealt_on").alias("last")
    )
    date_spine = bounds.select(explode_days("first", "last").alias("activity_date"))
    return date_spine.join(daily_counts, "activity_date", "left").fillna(0)


def activity_expiry_list(
    spark: SparkSession, source: Source, *, run_day: date, horizon_days: int = 14
) -> DataFrame:
    """List members whose active status expires within the horizon unless they close a new deal.

    Their next contract would fail the activity condition, so their manager should call before then.
    Withdrawn and non-reportable members are excluded.
    """
    tables = open_tables(spark, source)
    deal_date = day_of("deal_at")
    recent_activity = (
        _get_dated_contracts(tables)
        .filter(deal_date.between(run_day - LOOK_BACK, run_day))
        .groupBy(F.col("user_id").alias("member_id"))
        .agg(
            F.count("*").alias("recent_deals"), F.max(deal_date).alias("last_deal_date")
        )
        .withColumn("active_until", F.date_add("last_deal_date", LOOK_BACK.days))
        .withColumn("days_left", F.datediff("active_until", F.lit(run_day)))
    )
    return (
        reportable_members(tables)
        .filter(is_live("member_withdrawn"))
        .select("member_id", "member_name", "member_manager")
        .join(recent_activity.filter(F.col("days_left") < horizon_days), "member_id")
    )

"""Report reconciliation: exclusion reasons and differences between report versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.codes import CANCELLED, SIGNED_STATUSES
from leadledger.config import ALL_TIME, CURRENT, LEGACY, Period, Policy
from leadledger.functions.basics import case_when, is_live, is_true, total
from leadledger.functions.times import (
    day_of,
    in_period,
    month_start,
    timestamp_ntz_literal,
)
from leadledger.operators.credit import credited_deals, with_all_vehicles
from leadledger.operators.lifecycle import (
    LOG_ORDER,
    contracts,
    is_contract,
    is_signed,
    with_deal_time,
)
from leadledger.operators.population import party_requirements, with_parties
from leadledger.plans.reports.cancellations import get_cancelled_vehicles
from leadledger.plans.reports.members import get_legacy_member_results, member_results
from leadledger.sources.tables import Source, Tables, open_tables


def _get_signed_vehicles(tables: Tables) -> DataFrame:
    """Return all vehicles of signed counsels, with the columns the report filters need."""
    signed_df = tables["counsel_application"].filter(is_signed())
    enriched_df = with_parties(
        with_deal_time(signed_df, tables["counsel_status_log"]), tables
    )
    return with_all_vehicles(enriched_df, tables["counsel_vehicle"])


def _exclusion_reason(policy: Policy, period: Period | None) -> Column:
    """Return the first contract report requirement a vehicle fails, or null if it meets all."""
    requirements = {
        "counsel_deleted": is_live(strict=policy.strict_nulls),
        "no_log": F.col("has_log").isNotNull(),
        "vehicle_deleted": is_live("vehicle_deleted", policy.strict_nulls),
        **party_requirements(policy),
    }
    if period:
        requirements["no_deal_time"] = is_true(in_period("deal_at", period))
    return case_when((~condition, reason) for reason, condition in requirements.items())


def report_exclusions(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return signed counsels' vehicles excluded from the eligibility report, with the reason."""
    return (
        _get_signed_vehicles(open_tables(spark, source))
        .withColumn("reason", _exclusion_reason(CURRENT, period))
        .filter(F.col("reason").isNotNull())
        .select("counsel_vehicle_id", "counsel_id", "reason", "premium")
    )


def legacy_contract_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles the legacy contract report wrongly includes or excludes, with the cause.

    Both sets of rules are applied to the same joined rows, so the tables are read only once.
    """
    evaluated_df = _get_signed_vehicles(open_tables(spark, source)).withColumns(
        {
            "current_reason": _exclusion_reason(CURRENT, ALL_TIME),
            "legacy_reason": _exclusion_reason(LEGACY, None),
        }
    )
    in_current = F.col("current_reason").isNull()
    in_legacy = F.col("legacy_reason").isNull()
    has_null_flag = (
        F.col("is_deleted").isNull()
        | F.col("vehicle_deleted").isNull()
        | F.col("customer_deleted").isNull()
        | (F.col("member_id").isNotNull() & F.col("member_withdrawn").isNull())
    )
    cause = case_when(
        [(in_legacy, F.col("current_reason")), (has_null_flag, "null_delete_flag")],
        "card_status",
    )
    return evaluated_df.filter(in_current != in_legacy).select(
        "counsel_vehicle_id",
        "counsel_id",
        "user_id",
        F.when(in_legacy, "legacy_only").otherwise("current_only").alias("side"),
        cause.alias("cause"),
        "premium",
    )


def legacy_member_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return members in only one of the legacy and current reports, or whose metrics differ."""
    tables = open_tables(spark, source)

    def select_metrics(members: DataFrame, alias: str) -> DataFrame:
        return members.select(
            "member_id", F.struct("deal_count", "total_premium").alias(alias)
        )

    joined_df = select_metrics(get_legacy_member_results(tables), "legacy").join(
        select_metrics(member_results(tables), "current"), "member_id", "full"
    )
    legacy = F.col("legacy")
    current = F.col("current")
    diff_type = case_when(
        [(current.isNull(), "legacy_only"), (legacy.isNull(), "current_only")],
        "changed",
    )
    return joined_df.filter(~legacy.eqNullSafe(current)).select(
        "member_id",
        diff_type.alias("difference"),
        legacy["deal_count"].alias("legacy_deal_count"),
        current["deal_count"].alias("current_deal_count"),
        legacy["total_premium"].alias("legacy_premium"),
        current["total_premium"].alias("current_premium"),
    )


def cancellation_date_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancelled counsels whose reported deal date differs from the revenue booking date.

    Cancellation reports show the completion date, or null if the deal was cancelled before
    completion. Only counsels in the current or legacy report are considered.
    """
    tables = open_tables(spark, source)
    current_df = get_cancelled_vehicles(tables).filter(
        in_period("cancelled_at", ALL_TIME)
    )
    reported_df = current_df.unionByName(get_cancelled_vehicles(tables, LEGACY))
    cancelled_counsels = reported_df.select(
        "counsel_id", "join_completed_at"
    ).distinct()
    reported_date = day_of("join_completed_at")
    booked_date = day_of("deal_at")
    return (
        with_deal_time(cancelled_counsels, tables["counsel_status_log"])
        .filter(~reported_date.eqNullSafe(booked_date))
        .select(
            "counsel_id",
            reported_date.alias("shown_deal_date"),
            booked_date.alias("booked_deal_date"),
            F.datediff(reported_date, booked_date).alias("days_apart"),
            month_start(reported_date)
            .eqNullSafe(month_start(booked_date))
            .alias("same_month"),
        )
    )


def contract_changes_since(
    spark: SparkSession, source: Source, *, as_of: datetime
) -> DataFrame:
    """Return counsels that became or ceased to be contracts since a report run at ``as_of``.

    Counsels last updated before ``as_of`` use their current status and delete flag as their prior
    state. All others are assumed not to have been deleted at that time, and take their prior
    status from the last log row before ``as_of``.
    """
    tables = open_tables(spark, source)
    is_before_cutoff = F.col("created_at") < timestamp_ntz_literal(as_of)
    latest_log_entry = F.max(
        F.when(is_before_cutoff, F.struct(*LOG_ORDER, "new_counsel_status"))
    )
    log_snapshot = (
        tables["counsel_status_log"]
        .groupBy("counsel_id")
        .agg(latest_log_entry.alias("logged_then"), F.lit(True).alias("has_log"))
    )
    is_unchanged = F.coalesce("updated_at", "created_at") < timestamp_ntz_literal(as_of)
    prior_log_entry = F.col("logged_then")
    prior_status = F.when(is_unchanged, F.col("counsel_status")).otherwise(
        prior_log_entry["new_counsel_status"]
    )
    was_contract = (
        is_true(prior_status.isin(*SIGNED_STATUSES))
        & prior_log_entry.isNotNull()
        & (is_live() | ~is_unchanged)
    )
    is_current_contract = is_true(is_contract())
    change_type = case_when(
        [
            (is_current_contract, "signed"),
            (~is_live(), "deleted"),
            (F.col("counsel_status") == CANCELLED, "cancelled"),
        ],
        "unsigned",
    )
    return (
        tables["counsel_application"]
        .join(log_snapshot, "counsel_id")
        .filter(was_contract != is_current_contract)
        .select(
            "counsel_id",
            "user_id",
            change_type.alias("change"),
            prior_status.alias("status_then"),
            F.col("counsel_status").alias("status_now"),
        )
    )


def missing_log_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each member's extra deals and premium if signed counsels without logs counted."""
    tables = open_tables(spark, source)
    signed_df = contracts(
        tables["counsel_application"],
        tables["counsel_status_log"],
        replace(CURRENT, require_log=False),
    )
    has_log = F.col("has_log").isNotNull()
    return (
        credited_deals(signed_df, tables["counsel_vehicle"])
        .groupBy("user_id")
        .agg(
            F.count_if(has_log).alias("counted_deals"),
            F.count_if(~has_log).alias("unlogged_deals"),
            total("credited_premium", has_log).alias("counted_premium"),
            total("credited_premium", ~has_log).alias("unlogged_premium"),
            F.max(F.when(~has_log, F.col("deal_at"))).alias("last_unlogged_at"),
        )
        .filter(F.col("unlogged_deals") > 0)
    )

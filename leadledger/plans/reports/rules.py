"""Standalone jobs for each business rule used by the reports.

Use these to trace a reported figure back to the step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.config import (
    COMPLETED_MAPPINGS,
    CURRENT,
    DEFINED_GRADES,
    LEGACY,
    Grades,
    Mappings,
    Policy,
)
from leadledger.functions import labels
from leadledger.operators import activity, credit, ledger, lifecycle, population
from leadledger.plans.reports.layout import select_report_columns
from leadledger.sources.tables import Source, Tables, open_tables


def _get_contracts(tables: Tables, policy: Policy = CURRENT) -> DataFrame:
    return lifecycle.contracts(
        tables["counsel_application"], tables["counsel_status_log"], policy
    )


def status_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first payout-pending and last cancellation timestamps per logged counsel."""
    return lifecycle.status_milestones(open_tables(spark, source)["counsel_status_log"])


def contracts(
    spark: SparkSession, source: Source, *, policy: Policy = CURRENT
) -> DataFrame:
    """Return counsels that currently qualify as contracts, with their revenue recognition time."""
    return _get_contracts(open_tables(spark, source), policy).select(
        "counsel_id",
        "user_id",
        "counsel_status",
        "pending_at",
        "join_completed_at",
        "deal_at",
    )


def cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Return currently cancelled, non-deleted counsels with their last logged cancellation time."""
    tables = open_tables(spark, source)
    cancelled = lifecycle.cancellations(
        tables["counsel_application"], tables["counsel_status_log"]
    )
    return cancelled.select(
        "counsel_id", "user_id", "join_completed_at", "cancelled_at"
    )


def prior_activity(spark: SparkSession, source: Source) -> DataFrame:
    """For each contract, count its member's contracts in the preceding 60 days."""
    activity_counts = activity.with_prior_activity(
        _get_contracts(open_tables(spark, source))
    )
    return activity_counts.select("counsel_id", "user_id", "deal_at", "prev_60d_count")


def same_insurer_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the old insurer, new insurer and sales credit flag of each active contract vehicle."""
    tables = open_tables(spark, source)
    return select_report_columns(
        credit.with_active_vehicles(_get_contracts(tables), tables["counsel_vehicle"]),
        ["counsel_vehicle_id", "counsel_id", "old_insurer", "new_insurer", "credited"],
    )


def credited_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Return contracts that earn sales credit, with their credited vehicle count and premium."""
    tables = open_tables(spark, source)
    return credit.credited_deals(
        _get_contracts(tables), tables["counsel_vehicle"]
    ).select(
        "counsel_id", "user_id", "deal_at", "credited_vehicle_count", "credited_premium"
    )


def member_deal_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lifetime credited totals per member id, before member exclusions are applied."""
    tables = open_tables(spark, source)
    deals = credit.credited_deals(_get_contracts(tables), tables["counsel_vehicle"])
    return credit.member_deal_rollup(deals)


def member_vehicle_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lifetime totals per member id, counting vehicles as the legacy report does."""
    tables = open_tables(spark, source)
    vehicles = credit.with_active_vehicles(
        _get_contracts(tables, LEGACY), tables["counsel_vehicle"], LEGACY
    )
    return credit.member_vehicle_rollup(vehicles)


def ad_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's advertising balance and the id of its source ledger entry."""
    accounts = ledger.summarize_ad_accounts(
        open_tables(spark, source)["ad_point_transactions"]
    )
    return accounts.select("user_id", "last_entry_id", "remaining_amount")


def ad_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total advertising spend of each member with a completed withdrawal."""
    entries = open_tables(spark, source)["ad_point_transactions"]
    accounts = ledger.summarize_ad_accounts(
        entries.filter(F.col("type") == codes.WITHDRAWAL)
    )
    return accounts.select("user_id", F.col("withdrawn").alias("total_used"))


def reportable_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the members included in the member report, with their assigned manager."""
    members = population.reportable_members(open_tables(spark, source))
    return select_report_columns(
        members, ["member_id", "member_name", "member_manager", "withdrawn"]
    )


def reportable_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Return contracts that pass the contract reports' customer, member and manager filters."""
    tables = open_tables(spark, source)
    return population.reportable_deals(_get_contracts(tables), tables).select(
        "counsel_id", "customer_id", "member_id", "counsel_manager", "deal_at"
    )


def manager_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each counsel's manager differs from its member's assigned manager."""
    tables = open_tables(spark, source)
    counsels = population.with_member(tables["counsel_application"], tables)
    roles = ["counsel_manager", "member_manager"]
    for role in roles:
        counsels = population.with_manager(counsels, tables, role)
    return select_report_columns(counsels, ["counsel_id", *roles, "manager_mismatch"])


def counsel_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display labels for each counsel's codes and flags."""
    return select_report_columns(
        open_tables(spark, source)["counsel_application"],
        [
            "counsel_id",
            "channel",
            "new_insurer",
            "status",
            "counsel_kind",
            "self_family",
        ],
    )


def member_labels(
    spark: SparkSession,
    source: Source,
    *,
    mappings: Mappings = COMPLETED_MAPPINGS,
    grades: Grades = DEFINED_GRADES,
) -> DataFrame:
    """Return each member's type, eligibility, grade and membership status as shown in reports."""
    return open_tables(spark, source)["users"].select(
        F.col("id").alias("member_id"),
        labels.member_type_label(mappings).alias("member_type"),
        labels.member_type_is_eligible(mappings).alias("is_eligible"),
        labels.dealer_grade(grades).alias("dealer_grade"),
        labels.dealer_sub_type_label().alias("dealer_sub_type"),
        labels.membership_label().alias("membership"),
        labels.yes_no("is_deleted").alias("withdrawn"),
    )

"""Audits of the reports' assumptions about the source data.

Codes are compared exactly, and null is treated as a distinct value. Soft-deleted rows are
included unless an audit says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.basics import contains_pattern, is_live, is_true
from leadledger.operators.ledger import summarize_ad_accounts
from leadledger.operators.lifecycle import is_signed
from leadledger.sources.tables import Source, open_tables

# Sample insurer, channel and status codes whose labels are hard-coded in the reports.
SAMPLE_CODES = ("AXA", "SAMSUNG", "DEALER_APP", "CS", "ACCUMULATE_PENDING")


def _count_by(df: DataFrame, *columns: str, name: str = "cnt") -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def _value_counts(df: DataFrame, *columns: str) -> DataFrame:
    return _count_by(df, *columns).orderBy(F.desc("cnt"), *columns)


def audit_card_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count members by business-card status to show the values report filters must handle."""
    return _value_counts(open_tables(spark, source)["users"], "business_card_status")


def audit_counsel_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count counsels with ``is_deleted = false`` by status to reveal unhandled statuses."""
    counsels = open_tables(spark, source)["counsel_application"]
    return _value_counts(counsels.filter(is_live(strict=True)), "counsel_status")


def audit_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count log rows by stored previous and new status to show which transitions occur."""
    status_log = open_tables(spark, source)["counsel_status_log"]
    return _value_counts(status_log, "previous_counsel_status", "new_counsel_status")


def audit_member_types(spark: SparkSession, source: Source) -> DataFrame:
    """Count members by business type, sub-type and role to identify non-dealer members."""
    members = open_tables(spark, source)["users"]
    return _value_counts(members, "business_type", "business_sub_type", "role")


def audit_associate_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct values of the associate-member flag."""
    return open_tables(spark, source)["users"].select("is_associate").distinct()


def audit_missing_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Count signed counsels with ``is_deleted = false`` that reports drop for missing logs."""
    tables = open_tables(spark, source)
    signed_df = tables["counsel_application"].filter(is_live(strict=True) & is_signed())
    logged_ids = tables["counsel_status_log"].select("counsel_id").distinct()
    unlogged_df = signed_df.join(logged_ids, "counsel_id", "left_anti")
    return _count_by(unlogged_df, "counsel_status", name="missing_cnt")


def audit_vehicles_per_contract(spark: SparkSession, source: Source) -> DataFrame:
    """Count signed counsels by number of vehicles to show how vehicle rows overcount contracts.

    Only counsels and vehicles with ``is_deleted = false`` are included.
    """
    tables = open_tables(spark, source)
    signed_df = tables["counsel_application"].filter(is_live(strict=True) & is_signed())
    vehicles = tables["counsel_vehicle"].filter(is_live(strict=True))
    vehicle_counts = _count_by(vehicles, "counsel_id", name="vehicle_cnt").join(
        signed_df, "counsel_id"
    )
    return _count_by(vehicle_counts, "vehicle_cnt", name="counsel_cnt").orderBy(
        "vehicle_cnt"
    )


def audit_missing_prior_insurer(spark: SparkSession, source: Source) -> DataFrame:
    """Count signed counsels' vehicles, and those with no prior insurer, by registration type.

    Soft-deleted counsels and vehicles are excluded. A null prior insurer is expected for a newly
    registered car; for any other vehicle it indicates missing data.
    """
    tables = open_tables(spark, source)
    signed_df = tables["counsel_application"].filter(is_live() & is_signed())
    vehicle_counts = (
        tables["counsel_vehicle"]
        .filter(is_live())
        .groupBy("counsel_id", "registration_type")
        .agg(
            F.count("*").alias("vehicles"),
            F.count("exist_insurer_code").alias("insured"),
        )
    )
    return (
        vehicle_counts.join(signed_df, "counsel_id")
        .groupBy("registration_type")
        .agg(
            F.sum("vehicles").alias("total"),
            F.sum(F.col("vehicles") - F.col("insured")).alias("exist_null"),
        )
        .orderBy(F.desc("total"), "registration_type")
    )


def audit_balance_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return members whose cached ad balance differs from the ledger, largest difference first."""
    tables = open_tables(spark, source)
    balances = summarize_ad_accounts(tables["ad_point_transactions"]).select(
        F.col("user_id").alias("id"), "remaining_amount"
    )
    return (
        tables["users"]
        .select("id", "user_name", "ad_point")
        .join(balances, "id")
        .withColumn("diff", F.col("ad_point") - F.col("remaining_amount"))
        .filter(F.col("diff") != 0)
        .orderBy(F.abs("diff").desc(), "id")
    )


def audit_unmapped_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Count counsels for each channel or insurer code that has no label mapping.

    Null channels are reported because they display as "other". Null insurers are not, because
    they are expected before signing.
    """
    channel_col = "channel_path"
    insurer_col = "join_insurer_code"
    counsels = open_tables(spark, source)["counsel_application"]
    value = F.col("val")
    is_unmapped = F.when(
        F.col("col") == channel_col, ~is_true(value.isin(*codes.CHANNEL_LABELS))
    ).otherwise(~value.isin(*codes.INSURER_LABELS))
    unpivoted_df = counsels.unpivot([], [channel_col, insurer_col], "col", "val")
    return _count_by(unpivoted_df.filter(is_unmapped), "col", "val")


def audit_code_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts for the code columns whose label mappings need completing."""
    tables = open_tables(spark, source)
    member_type = F.concat(
        "business_type", F.lit(" / "), F.coalesce("business_sub_type", F.lit("-"))
    )
    member_codes = tables["users"].select(
        F.lit("business_type").alias("col"), member_type.alias("val")
    )
    counsel_codes = tables["counsel_application"].unpivot(
        [], ["vehicle_usage_code", "subscription_type", "insurance_type"], "col", "val"
    )
    code_counts = _count_by(member_codes.unionByName(counsel_codes), "col", "val")
    return code_counts.orderBy("col", F.desc("cnt"), "val")


def audit_code_dictionary(
    spark: SparkSession, source: Source, *, wanted_codes: Sequence[str] = SAMPLE_CODES
) -> DataFrame:
    """Look up the given codes in the code table to check whether it could supply their labels.

    Entries with ``is_delete = false`` are returned, whether or not they are active.
    """
    return (
        open_tables(spark, source)["common_code"]
        .filter(
            is_live("is_delete", strict=True)
            & F.col("common_code").isin(list(wanted_codes))
        )
        .select("group_code", "common_code", "common_code_name")
        .orderBy(F.asc_nulls_last("group_code"), "common_code", "common_code_name")
    )


def audit_test_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return members whose name or login indicates a test account; no report checks for this."""
    has_test_name = contains_pattern("user_name", codes.TEST_NAME_MARKER)
    has_test_login = contains_pattern("user_id", codes.TEST_LOGIN_MARKER)
    members = open_tables(spark, source)["users"].filter(has_test_name | has_test_login)
    return members.select("id", "user_id", "user_name", "business_type", "is_deleted")

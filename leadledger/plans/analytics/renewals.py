"""Renewal analytics: upcoming expirations, retention, renewal chains and overlapping coverage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import is_live, is_true
from leadledger.functions.labels import insurer_label
from leadledger.functions.times import day_of, month_start
from leadledger.operators.chains import resolve_chains
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.frames import join_many_to_one
from leadledger.operators.lifecycle import contracts, is_contract, with_deal_time
from leadledger.operators.overlaps import find_coverage_conflicts
from leadledger.plans.reports.contracts import get_reportable_contracts
from leadledger.sources.files import materialize
from leadledger.sources.tables import Source, open_tables

ORIGIN_ID_COLUMN = "renewal_origin_counsel_id"


def _filter_renewals(counsels: DataFrame) -> DataFrame:
    """Return non-deleted counsels that reference another counsel as their renewal origin."""
    return counsels.filter(is_live() & (F.col(ORIGIN_ID_COLUMN) != F.col("counsel_id")))


def renewal_due_list(
    spark: SparkSession, source: Source, *, run_day: date, horizon_days: int = 90
) -> DataFrame:
    """List reportable vehicles whose policy expires within the horizon and has no renewal yet."""
    tables = open_tables(spark, source)
    end_date = F.col("insurance_end_dt")
    expiring_contracts = get_reportable_contracts(tables).filter(
        (end_date >= run_day) & (end_date < run_day + timedelta(days=horizon_days))
    )
    origin_ids = _filter_renewals(tables["counsel_application"]).select(
        F.col(ORIGIN_ID_COLUMN).alias("counsel_id")
    )
    due_contracts = expiring_contracts.join(
        origin_ids.distinct(), "counsel_id", "left_anti"
    )
    return with_active_vehicles(due_contracts, tables["counsel_vehicle"]).select(
        "counsel_vehicle_id",
        "counsel_id",
        "customer_id",
        "counsel_manager_id",
        "plate",
        "premium",
        insurer_label("join_insurer_code").alias("insurer"),
        end_date,
        F.datediff(end_date, F.lit(run_day)).alias("days_left"),
        is_true("is_marketing_agreed").alias("marketing_agreed"),
    )


def renewal_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count contracts offered a renewal, renewed and switched, by expiry month and insurer."""
    tables = open_tables(spark, source)
    counsels = with_deal_time(
        tables["counsel_application"], tables["counsel_status_log"]
    )
    insurer = F.col("join_insurer_code")
    # A switch occurred if and only if the min or max renewal insurer differs from the original.
    renewal_insurer = F.when(is_contract(), insurer)
    renewals = (
        _filter_renewals(counsels)
        .groupBy(F.col(ORIGIN_ID_COLUMN).alias("counsel_id"))
        .agg(
            F.bool_or(is_true(is_contract())).alias("renewed"),
            F.min(renewal_insurer).alias("lowest"),
            F.max(renewal_insurer).alias("highest"),
        )
    )
    has_switched = (F.col("lowest") != insurer) | (F.col("highest") != insurer)
    return (
        counsels.filter(is_contract() & F.col("insurance_end_dt").isNotNull())
        .join(renewals, "counsel_id", "left")
        .groupBy(
            month_start("insurance_end_dt").alias("end_month"),
            insurer_label(insurer).alias("insurer"),
        )
        .agg(
            F.count("*").alias("expiring_count"),
            F.count("renewed").alias("offered_count"),
            F.count_if("renewed").alias("renewed_count"),
            F.count_if(has_switched).alias("switched_count"),
        )
        .withColumn("retention_rate", F.col("renewed_count") / F.col("expiring_count"))
    )


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each counsel's renewal chain to its root counsel and original referring member.

    ``chain_size`` counts all counsels with that root. A chain that ends in a cycle has no root.
    """
    counsels = open_tables(spark, source)["counsel_application"]
    chains = resolve_chains(counsels, "counsel_id", ORIGIN_ID_COLUMN)
    referrers = counsels.select(F.col("counsel_id").alias("root_id"), "user_id")
    roots = chains.groupBy("root_id").count().join(referrers, "root_id")
    return join_many_to_one(chains, roots, "root_id", "left").select(
        "counsel_id",
        "outcome",
        F.col("root_id").alias("root_counsel_id"),
        "depth",
        F.col("user_id").alias("root_user_id"),
        F.col("count").alias("chain_size"),
    )


def overlapping_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Find vehicles covered by overlapping contracts, which may indicate double crediting.

    Vehicles are matched by trimmed, case-insensitive VIN. Coverage runs from the deal date up to
    the policy end date. A renewal is allowed to overlap the contract it renews.
    """
    tables = open_tables(spark, source)
    signed_contracts = contracts(
        tables["counsel_application"], tables["counsel_status_log"]
    )
    vehicles = materialize(
        with_active_vehicles(signed_contracts, tables["counsel_vehicle"])
        .select(
            "counsel_vehicle_id",
            "counsel_id",
            F.upper(F.trim("vin")).alias("car"),
            F.col(ORIGIN_ID_COLUMN).alias("origin_id"),
            day_of("deal_at").alias("starts_on"),
            F.col("insurance_end_dt").alias("ends_on"),
        )
        .filter((F.col("car") != "") & (F.col("starts_on") < F.col("ends_on"))),
        "covered-vehicles",
    )
    conflicts = find_coverage_conflicts(vehicles.drop("counsel_vehicle_id").distinct())
    return join_many_to_one(vehicles, conflicts, ["car", "counsel_id"]).select(
        "counsel_vehicle_id",
        "counsel_id",
        "car",
        "clash_count",
        "first_other_counsel_id",
    )

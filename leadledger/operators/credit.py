"""Vehicle sales credit: members earn no credit for a vehicle renewed with the same insurer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.config import CURRENT, Policy
from leadledger.functions.basics import is_live, is_true, total
from leadledger.operators.frames import join_many_to_one


def is_credited() -> Column:
    """Return true unless the vehicle's old and new insurers are both non-null and equal."""
    return ~is_true(F.col("exist_insurer_code") == F.col("join_insurer_code"))


def with_all_vehicles(counsels: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return one row per vehicle of the given counsels, including deleted vehicles."""
    vehicle_details = vehicles.select(
        "counsel_id",
        "counsel_vehicle_id",
        F.col("license_plate_number").alias("plate"),
        "vin",
        "registration_type",
        "exist_insurer_code",
        F.col("contract_amount").alias("premium"),
        F.col("is_deleted").alias("vehicle_deleted"),
    )
    return join_many_to_one(vehicle_details, counsels, "counsel_id")


def with_active_vehicles(
    counsels: DataFrame, vehicles: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Return one row per non-deleted vehicle of the given counsels."""
    is_active = is_live("vehicle_deleted", policy.strict_nulls)
    return with_all_vehicles(counsels, vehicles).filter(is_active)


def with_vehicle_totals(
    counsels: DataFrame, vehicles: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Add total and credited counts and premiums for each counsel's non-deleted vehicles.

    The columns are ``vehicle_count``, ``credited_vehicle_count``, ``premium`` and
    ``credited_premium``, all 0 for counsels without vehicles. Vehicles are pre-aggregated by old
    insurer, so even the largest fleet contributes only a few rows to the join.
    """
    by_old_insurer = (
        vehicles.filter(is_live(strict=policy.strict_nulls))
        .groupBy("counsel_id", "exist_insurer_code")
        .agg(F.count("*").alias("vehicles"), F.sum("contract_amount").alias("amount"))
    )
    credited = is_credited()
    return (
        counsels.join(by_old_insurer, "counsel_id", "left")
        .groupBy(*counsels.columns)
        .agg(
            total("vehicles").alias("vehicle_count"),
            total("vehicles", credited).alias("credited_vehicle_count"),
            total("amount").alias("premium"),
            total("amount", credited).alias("credited_premium"),
        )
    )


def credited_deals(contracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the contracts that earn sales credit: those with at least one credited vehicle."""
    deals = contracts.select(
        "counsel_id",
        "user_id",
        "deal_at",
        "has_log",
        "is_self_family_contract",
        "join_insurer_code",
    )
    return with_vehicle_totals(deals, vehicles).filter(
        F.col("credited_vehicle_count") > 0
    )


def _deal_time_aggregates() -> list[Column]:
    return [
        F.min("deal_at").alias("first_deal_at"),
        F.max("deal_at").alias("last_deal_at"),
    ]


def member_deal_rollup(deals: DataFrame) -> DataFrame:
    """Aggregate credited deals into lifetime totals per member."""
    return deals.groupBy(F.col("user_id").alias("member_id")).agg(
        F.count("*").alias("deal_count"),
        F.count_if("is_self_family_contract").alias("self_family_count"),
        F.sum("credited_premium").alias("total_premium"),
        *_deal_time_aggregates(),
    )


def member_vehicle_rollup(contract_vehicles: DataFrame) -> DataFrame:
    """Aggregate legacy lifetime totals per member, counting every vehicle as a credited deal."""
    return contract_vehicles.groupBy(F.col("user_id").alias("member_id")).agg(
        F.count("*").alias("deal_count"),
        total("premium").alias("total_premium"),
        *_deal_time_aggregates(),
    )

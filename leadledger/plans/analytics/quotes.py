"""Quote analytics: insurer pricing, turnaround times, and quoted versus contracted premiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import coalesce_zero
from leadledger.functions.times import month_start, seconds_between
from leadledger.operators.chains import resolve_chains
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.frames import latest_per_key, with_group_totals
from leadledger.operators.lifecycle import contracts
from leadledger.operators.quotes import with_sorted_quotes
from leadledger.sources.tables import Source, open_tables

ESTIMATE_ORDER = ("created_at", "estimate_id")


def quote_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Explode estimates into one row per quote, with a null quote for estimates that have none."""
    estimates = open_tables(spark, source)["comparison_estimate"]
    return (
        with_sorted_quotes(estimates, "request_vehicle_id")
        .withColumn("quote", F.explode_outer("quotes"))
        .select("estimate_id", "request_vehicle_id", "quote.insurer", "quote.amount")
    )


def insurer_quote_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each insurer's monthly cheapest-quote count, mean rank and mean gap to the cheapest.

    Only estimates with two or more quotes are included. Quotes are ranked within each estimate's
    array, with ties sharing a rank.
    """
    estimates = open_tables(spark, source)["comparison_estimate"]
    amount = F.col("quote.amount")
    rank = F.array_position("amounts", amount)
    return (
        with_sorted_quotes(estimates, "created_at")
        .filter(F.size("quotes") >= 2)
        .select(
            month_start("created_at").alias("quote_month"),
            F.col("quotes.amount").alias("amounts"),
            F.explode("quotes").alias("quote"),
        )
        .groupBy("quote_month", F.col("quote.insurer").alias("insurer"))
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(rank == 1).alias("cheapest_count"),
            F.avg(rank).alias("mean_rank"),
            F.avg(amount - F.col("amounts")[0]).alias("mean_gap"),
        )
    )


def quote_vs_contract(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each contract vehicle's premium to the cheapest quote in its latest quoted estimate.

    Estimates are joined through the requested vehicle because their denormalized counsel id is
    unreliable.
    """
    tables = open_tables(spark, source)
    estimates = with_sorted_quotes(
        tables["comparison_estimate"], "request_vehicle_id", "created_at"
    )
    latest_per_request_vehicle = latest_per_key(
        estimates.filter(F.size("quotes") > 0), ["request_vehicle_id"], ESTIMATE_ORDER
    )
    request_vehicles = tables["comparison_request_vehicle"].select(
        "request_vehicle_id", "counsel_vehicle_id"
    )
    latest_per_vehicle = latest_per_key(
        latest_per_request_vehicle.join(
            request_vehicles.distinct(), "request_vehicle_id"
        ),
        ["counsel_vehicle_id"],
        ESTIMATE_ORDER,
    )
    signed_contracts = contracts(
        tables["counsel_application"], tables["counsel_status_log"]
    )
    cheapest_quote = F.col("quotes")[0]
    chosen_quotes = F.filter(
        "quotes", lambda quote: quote["insurer"] == F.col("join_insurer_code")
    )
    return (
        with_active_vehicles(signed_contracts, tables["counsel_vehicle"])
        .join(latest_per_vehicle, "counsel_vehicle_id")
        .select(
            "counsel_vehicle_id",
            "estimate_id",
            F.size("quotes").cast("long").alias("quote_count"),
            cheapest_quote["insurer"].alias("best_insurer"),
            cheapest_quote["amount"].alias("best_amount"),
            F.get(chosen_quotes, 0)["amount"].alias("chosen_amount"),
            "premium",
            (F.col("premium") - cheapest_quote["amount"]).alias("above_best"),
        )
    )


def quote_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time from each comparison request until all its vehicles have an estimate."""
    tables = open_tables(spark, source)
    vehicle_stats = (
        tables["comparison_estimate"]
        .select("estimate_id", "request_vehicle_id", "parent_estimate_id", "created_at")
        .distinct()
        .groupBy("request_vehicle_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.count("parent_estimate_id").alias("revisions"),
        )
    )
    request_stats = (
        tables["comparison_request_vehicle"]
        .select("request_vehicle_id", "request_id")
        .dropDuplicates(["request_vehicle_id"])
        .join(vehicle_stats, "request_vehicle_id", "left")
        .groupBy("request_id")
        .agg(
            F.count("*").alias("vehicles"),
            F.count("first_at").alias("estimated"),
            F.sum("revisions").alias("revisions"),
            F.when(F.count("first_at") == F.count("*"), F.max("first_at")).alias(
                "answered_at"
            ),
        )
    )
    return (
        tables["comparison_request"]
        .join(request_stats, "request_id", "left")
        .select(
            "request_id",
            "manager_id",
            "request_status",
            coalesce_zero("vehicles").alias("vehicle_count"),
            coalesce_zero("estimated").alias("estimated_vehicle_count"),
            coalesce_zero("revisions").alias("revision_count"),
            "answered_at",
            seconds_between("created_at", "answered_at").alias("turnaround_seconds"),
        )
    )


def quote_revision_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each estimate to its root estimate and flag the latest revision per root."""
    estimates = (
        open_tables(spark, source)["comparison_estimate"]
        .select("estimate_id", "parent_estimate_id", "created_at")
        .dropDuplicates(["estimate_id"])
    )
    chains = resolve_chains(estimates, "estimate_id", "parent_estimate_id")
    chains_with_latest = with_group_totals(
        chains.join(estimates, "estimate_id"),
        key="root_id",
        row_id="estimate_id",
        totals={"newest": (F.max, F.struct(*ESTIMATE_ORDER))},
    )
    return chains_with_latest.select(
        "estimate_id",
        "outcome",
        F.col("root_id").alias("root_estimate_id"),
        "depth",
        (F.col("newest.estimate_id") == F.col("estimate_id")).alias("is_latest"),
    )

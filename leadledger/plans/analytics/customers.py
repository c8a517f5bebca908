"""Duplicate customer and household detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import is_live
from leadledger.operators.clusters import with_cluster_id
from leadledger.operators.frames import with_group_totals
from leadledger.sources.tables import Source, open_tables

PHONE_COLUMNS = ("customer_phone_number", "customer_sub_phone_number")
MIN_PHONE_DIGITS = 8


def _is_valid_phone_number(digits: Column) -> Column:
    return (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")


def customer_phone_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group non-deleted customers into connected components by shared phone number.

    Numbers are normalized to digits; short and all-zero numbers are ignored. The cluster id is
    the smallest customer id in the cluster.
    """
    normalized_phones = [
        F.regexp_replace(column, "[^0-9]", "") for column in PHONE_COLUMNS
    ]
    customers = (
        open_tables(spark, source)["policyholder"]
        .filter(is_live())
        .select(
            "customer_id",
            F.filter(F.array(*normalized_phones), _is_valid_phone_number).alias(
                "numbers"
            ),
        )
    )
    clustered = with_cluster_id(customers, "customer_id", "numbers")
    with_cluster_size = with_group_totals(
        clustered, "cluster_id", "customer_id", {"cluster_size": (F.sum, F.lit(1))}
    )
    return with_cluster_size.select("customer_id", "cluster_id", "cluster_size")

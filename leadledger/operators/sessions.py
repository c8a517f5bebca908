"""Sessionize managers' logged actions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.times import interval_literal, time_bucket

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    actions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate already deduplicated log rows per manager and time bucket of width ``gap``.

    Actions in one bucket are less than ``gap`` apart, so they always belong to the same session.
    The result has at most one row per manager and bucket, regardless of action volume.
    """
    return (
        actions.groupBy("manager_id", time_bucket("created_at", gap).alias("slot"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("action_count"),
            F.count_if(F.col("log_type") == codes.STATUS_CHANGE).alias(
                "status_change_count"
            ),
        )
        .drop("slot")
    )


def find_affected_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions within ``gap`` of a partial session.

    Only rows in the same or adjacent time buckets are compared.
    """
    buckets = F.sequence(
        time_bucket("started_at", gap) - 1, time_bucket("ended_at", gap) + 1
    )
    padded_ranges = partial_sessions.select(
        "manager_id",
        time_bucket("started_at", gap).alias("slot"),
        (F.col("started_at") - interval_literal(gap)).alias("reaches_from"),
        (F.col("ended_at") + interval_literal(gap)).alias("reaches_to"),
    )
    candidates = sessions.withColumn("slot", F.explode(buckets)).join(
        padded_ranges, ["manager_id", "slot"]
    )
    affected = candidates.filter(
        "started_at <= reaches_to AND ended_at >= reaches_from"
    )
    return affected.select(*sessions.columns).distinct()


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap`` apart."""
    manager_window = Window.partitionBy("manager_id").orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        manager_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("started_at") > max_prior_end + interval_literal(gap)
        )
        .withColumn("session", F.count_if("after_pause").over(manager_window))
        .groupBy("manager_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("action_count").alias("action_count"),
            F.sum("status_change_count").alias("status_change_count"),
        )
        .drop("session")
    )

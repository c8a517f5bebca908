"""Streaming summaries of sales activity. Their size grows with the date range, not log volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadledger import codes
from leadledger.config import AVAILABLE_NOW, TriggerConfig
from leadledger.functions.times import day_of
from leadledger.operators.frames import latest_per_key
from leadledger.operators.sessions import (
    merge_sessions,
    build_partial_sessions,
    find_affected_sessions,
)
from leadledger.sources.store import CommitMetadata, StoredTable
from leadledger.streaming.runner import start_running_summary

SESSION_KEY = ["manager_id", "started_at"]


def _to_partial_counts(changes: DataFrame) -> DataFrame:
    return changes.select(
        day_of("created_at").alias("change_date"),
        "new_counsel_status",
        F.lit(1).alias("change_count"),
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
    )


def _merge_status_counts(
    table: StoredTable, changes: DataFrame, notes: CommitMetadata
) -> None:
    counts = _to_partial_counts(changes)
    if table.exists():
        counts = counts.unionByName(table.read())
    totals = counts.groupBy("change_date", "new_counsel_status").agg(
        F.sum("change_count").alias("change_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    table.replace(totals, notes=notes)


def _upsert_sessions(
    table: StoredTable, actions: DataFrame, notes: CommitMetadata
) -> None:
    """Merge and upsert only the sessions affected by the new actions."""
    partial_sessions = build_partial_sessions(actions)
    existing_sessions = (
        read_current_sessions(table) if table.exists() else partial_sessions.limit(0)
    )
    affected_sessions = find_affected_sessions(existing_sessions, partial_sessions)
    # A session merged into one with an earlier start is left as a tombstone with zero actions.
    tombstones = affected_sessions.withColumn("action_count", F.lit(0))
    updates = merge_sessions(
        partial_sessions.unionByName(affected_sessions)
    ).unionByName(tombstones)
    table.upsert(
        latest_per_key(updates, SESSION_KEY, ["action_count"]), SESSION_KEY, notes=notes
    )


def read_current_sessions(table: StoredTable) -> DataFrame:
    """Read the sessions written by ``track_manager_sessions``, excluding tombstones."""
    return table.read().filter(F.col("action_count") > 0)


def count_daily_status_changes(
    log: DataFrame, table: StoredTable, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Count distinct status changes by event date and status, including late-arriving ones."""
    changes = log.filter(F.col("log_type") == codes.STATUS_CHANGE).select(
        "log_id", "new_counsel_status", "created_at"
    )
    return start_running_summary(changes, "log_id", table, _merge_status_counts, pace)


def track_manager_sessions(
    log: DataFrame, table: StoredTable, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each manager's work sessions, split by inactivity gaps of more than 30 minutes.

    A late action can extend an existing session or merge two sessions.
    """
    actions = log.select("log_id", "manager_id", "log_type", "created_at")
    return start_running_summary(actions, "log_id", table, _upsert_sessions, pace)

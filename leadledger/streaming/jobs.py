"""Streaming job entry points that read a landing directory with one subdirectory per table.

A job processes the available files and returns its table; with ``pace.every``, it keeps running.
Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import AVAILABLE_NOW, TriggerConfig
from leadledger.functions.times import day_of
from leadledger.plans.warehouse.counsel_changes import CHANGE_TIME, CounselStore
from leadledger.sources.catalog import (
    COUNSEL_EXTRACT,
    ESTIMATES,
    LEDGER,
    REQUEST_VEHICLES,
    STATUS_LOG,
    TableSpec,
)
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.store import StoredTable, open_output_table
from leadledger.sources.tables import Source, open_tables
from leadledger.streaming import deadlines, loads, standings, workload
from leadledger.streaming.runner import read_landing_stream


def _run_stream(
    start_query: Callable[..., StreamingQuery],
    input_specs: Sequence[TableSpec],
    landing_dir: str,
    table: StoredTable,
    pace: TriggerConfig,
) -> DataFrame:
    streams = [
        read_landing_stream(table.spark, spec, landing_dir, pace)
        for spec in input_specs
    ]
    start_query(*streams, table, pace).awaitTermination()
    return table.read()


def stream_status_log_ingest(
    spark: SparkSession,
    source: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest incoming status log files into the warehouse, loading each row exactly once."""
    table = open_output_table(spark, out_dir, STATUS_LOG.name)
    log = _run_stream(loads.ingest_status_log, [STATUS_LOG], source, table, pace)
    return log.select(*STATUS_LOG.columns, day_of("created_at").alias("created_on"))


def stream_counsel_upsert(
    spark: SparkSession,
    source: str,
    *,
    start_from: Source | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming extract files into the warehouse's counsel table.

    If the table does not exist yet, it is initialized from the counsels in ``start_from``.
    """
    store = CounselStore(spark, resolve_output_dir(spark, out_dir))
    if start_from:
        store.start_from(open_tables(spark, start_from)["counsel_application"])
    extract = read_landing_stream(spark, COUNSEL_EXTRACT, source, pace)
    loads.upsert_counsels(extract, store, pace).awaitTermination()
    return store.read().select(
        "counsel_id",
        "customer_id",
        "user_id",
        "counsel_status",
        "counsel_manager_id",
        "join_completed_at",
        "is_deleted",
        F.expr(CHANGE_TIME).alias("changed_at"),
        "extract_id",
    )


def stream_status_milestones(
    spark: SparkSession,
    source: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each counsel's first payout-pending time, last cancellation and latest status."""
    table = open_output_table(spark, out_dir, "status_milestones")
    return _run_stream(
        standings.track_status_milestones, [STATUS_LOG], source, table, pace
    )


def stream_ad_balances(
    spark: SparkSession,
    source: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each member's advertising balance and lifetime spend as ledger entries arrive."""
    table = open_output_table(spark, out_dir, "ad_balances")
    return _run_stream(standings.track_ad_balances, [LEDGER], source, table, pace)


def stream_daily_status_counts(
    spark: SparkSession,
    source: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Count status changes per day and status as they arrive."""
    table = open_output_table(spark, out_dir, "daily_status_counts")
    return _run_stream(
        workload.count_daily_status_changes, [STATUS_LOG], source, table, pace
    )


def stream_manager_sessions(
    spark: SparkSession,
    source: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Sessionize each manager's actions as they arrive."""
    table = open_output_table(spark, out_dir, "manager_sessions")
    _run_stream(workload.track_manager_sessions, [STATUS_LOG], source, table, pace)
    return workload.read_current_sessions(table)


def stream_quote_deadlines(
    spark: SparkSession,
    source: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Flag incoming request vehicles that receive no estimate within four hours."""
    table = open_output_table(spark, out_dir, "quote_deadlines")
    return _run_stream(
        deadlines.track_quote_deadlines,
        [REQUEST_VEHICLES, ESTIMATES],
        source,
        table,
        pace,
    )

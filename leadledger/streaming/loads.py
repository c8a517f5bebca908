"""Streaming versions of the warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import AVAILABLE_NOW, TriggerConfig
from leadledger.plans.warehouse.counsel_changes import CounselStore, conform_extract
from leadledger.sources.appending import append_new_rows
from leadledger.sources.store import StoredTable
from leadledger.streaming.runner import start


def ingest_status_log(
    log: DataFrame, table: StoredTable, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append incoming log rows, deduplicating by ``log_id`` however late a duplicate arrives."""
    return start(
        log, table, lambda batch_df, _: append_new_rows(table, batch_df, "log_id"), pace
    )


def upsert_counsels(
    extract: DataFrame, store: CounselStore, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert incoming raw counsel changes into the counsel table, quarantining invalid rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changes = conform_extract(batch_df)
        store.set_aside(changes.invalid())
        store.merge(changes.valid())

    return start(extract, store.table, process_batch, pace)

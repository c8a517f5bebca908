"""Helpers to read file streams and apply each micro-batch to a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import AVAILABLE_NOW, TriggerConfig
from leadledger.sources.appending import MONTH_COLUMN, append_new_rows
from leadledger.sources.catalog import TableSpec
from leadledger.sources.store import CommitMetadata, StoredTable

LAST_BATCH_KEY = "stream_batch"


def read_landing_stream(
    spark: SparkSession,
    spec: TableSpec,
    landing_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<table>`` using the declared schema."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(f"{landing_dir}/{spec.name}")


def start(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], object],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that writes to ``table``.

    The checkpoint is stored in the table's directory, so the two are moved or dropped together.
    Spark replays unfinished micro-batches, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def open_seen_rows_table(table: StoredTable) -> StoredTable:
    """Open the state table that stores the rows a stream has received so far."""
    return StoredTable(table.spark, f"{table.path}/arrived_rows")


def start_running_summary(
    stream_df: DataFrame,
    key: str,
    table: StoredTable,
    update_summary: Callable[[StoredTable, DataFrame, CommitMetadata], object],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that deduplicates a stream by ``key`` and incrementally updates a summary.

    Duplicates can arrive arbitrarily late, so deduplicating in Spark's state store would retain
    every key forever. Keys go to a state table instead, where each micro-batch searches only its
    own dates. Both tables record their last committed batch ID, which makes replays idempotent.

    Args:
        update_summary: Merges a batch's new rows into the table and commits the metadata with them.
    """
    seen_table = open_seen_rows_table(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {LAST_BATCH_KEY: batch_id}
        if seen_table.notes().get(LAST_BATCH_KEY) != batch_id:
            append_new_rows(seen_table, batch_df, key, commit_metadata)
        if table.notes().get(LAST_BATCH_KEY) != batch_id:
            update_summary(
                table, seen_table.read_last_write().drop(MONTH_COLUMN), commit_metadata
            )

    return start(stream_df, table, process_batch, pace)

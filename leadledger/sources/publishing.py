"""Publish output directories for external consumers, fully replacing them on each run.

A published directory contains only the files of the last successful run. Each run writes to a
staging directory under the sibling ``_history`` directory, then swaps it into place. Nothing is
deleted: earlier runs and failed writes remain in ``_history`` for the owner's retention policy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadledger.sources import files

HISTORY_DIR = "_history"

# Markers that identify job output. A non-empty directory without one is never replaced.
_OUTPUT_MARKER_GLOB = "{_published,_versions}"


def publish(
    spark: SparkSession, output_dir: str, name: str, write_fn: Callable[[str], object]
) -> str:
    """Stage output with ``write_fn``, move it to ``<output_dir>/<name>``, and return that path."""
    path = posixpath.join(output_dir, name)
    if files.glob_paths(spark, f"{path}/*") and not files.glob_paths(
        spark, f"{path}/{_OUTPUT_MARKER_GLOB}"
    ):
        raise FileExistsError(f"{path} holds files that no job has published")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    history_prefix = posixpath.join(output_dir, HISTORY_DIR, name, run_id)
    write_fn(f"{history_prefix}-draft")
    files.create_file(spark, f"{history_prefix}-draft/_published", b"")
    target_exists = files.exists(spark, path)
    if target_exists:
        files.move(spark, path, f"{history_prefix}-replaced")
    try:
        files.move(spark, f"{history_prefix}-draft", path)
    except Exception:
        if target_exists:
            files.move(spark, f"{history_prefix}-replaced", path)
        raise
    return path


def publish_table(
    df: DataFrame, out_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as plain Parquet under ``out_dir`` or a working directory and read it back."""
    spark = df.sparkSession
    # Unlike repartition, the rebalance hint splits skewed partitions.
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write
    output_dir = files.resolve_output_dir(spark, out_dir)
    path = publish(
        spark,
        output_dir,
        name,
        lambda staging_dir: writer.parquet(staging_dir, partitionBy=partition_by),
    )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

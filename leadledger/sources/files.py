"""Helpers for small files and working directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, path)
    target_path = _get_fs_and_path(spark, target)[1]
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"another writer has created {target}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_file(spark, path))


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    create_file(spark, path, json.dumps(value, indent=1).encode())


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="leadledger-", ignore_cleanup_errors=True)


def new_working_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the directory shared by all executors.

    The directory is set by ``spark.checkpoint.dir``. It may be unset only in local mode, which
    falls back to a temporary directory that lasts for the lifetime of the Python process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that executors share"
            )
        shared_dir = Path(_get_local_temp_dir().name).as_uri()
    return f"{shared_dir.rstrip('/')}/{sc.applicationId}/{purpose}-{uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new working directory."""
    return str(out_dir).rstrip("/") if out_dir else new_working_dir(spark, "output")


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a working directory as Parquet and read it back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also
    enables downstream column pruning and join strategy selection based on the actual data size.
    """
    spark = rows.sparkSession
    working_dir = new_working_dir(spark, purpose)
    rows.write.parquet(working_dir, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(working_dir)

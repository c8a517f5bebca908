"""Run NumPy code on size-limited text batches in Spark tasks and materialize the results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.arrays import bounded_slices
from leadledger.sources import files

# Bytes of text per batch. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 1 << 20

# Trade CPU time for scratch space, since a corpus is written there more than once.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes aliased as ``text``, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def integer_id(column: str, name: str = "doc_id") -> Column:
    """Cast an ID column to long and alias it as ``name``."""
    return F.col(column).cast("long").alias(name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    archive_path = f"{files.new_working_dir(spark, package_dir.name)}.zip"
    files.create_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``; an oversized text gets its own batch."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def group_aligned_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so no group spans two batches. Input must be sorted by the integer ``key``."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        remainder = batch[last_group_start:]
        if last_group_start:
            yield batch[:last_group_start]
    if remainder is not None:
        yield remainder


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], dict[str, object]],
    result_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the binary ``text`` column with the columns ``batch_fn`` returns for each batch."""
    ship_library(df.sparkSession)
    passthrough_types = {name: dtype for name, dtype in df.dtypes if name != "text"}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, batch_bytes):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_types}
                | batch_fn(batch["text"])
            )

    passthrough_fields = [
        f"`{name}` {dtype}" for name, dtype in passthrough_types.items()
    ]
    return df.mapInArrow(
        process_batches, ", ".join([*passthrough_fields, result_schema])
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, releasing upstream shuffle files.

    Once the data is written, Spark no longer needs those files to recover from executor loss.
    """
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _MATERIALIZE_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return files.materialize(df, purpose)

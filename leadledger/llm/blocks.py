"""Hash-partition the distinct texts of a corpus into blocks and count keys across blocks.

Each block pre-aggregates its keys and shuffles each distinct key to one bucket. Buckets return
statistics only for keys that occur more than once in the corpus. This limits skew: even a key in a
third of all texts costs one entry per block. Keys far outnumber texts, so entries are packed for
the shuffle as six bytes plus a count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import from_binary, run_offsets, to_binary
from leadledger.llm.tasks import (
    integer_id,
    ship_library,
    shuffle_partitions,
    materialize,
    utf8,
)
from leadledger.operators.frames import join_many_to_one

BLOCK_BYTES = 8 << 20
POSITIONS_PER_BLOCK = 1 << 16

# A text is deduplicated before partitioning if its copies total more than this many bytes.
_HEAVY_BYTES = 1 << 17
# Per-row overhead in a block, excluding the text itself.
_ROW_BYTES = 256


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of a binary text's SHA-256 as its fingerprint."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def with_digest(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the ``doc_id``, binary ``text`` and ``digest`` of every row."""
    texts = documents.select(integer_id(id_column), utf8(text_column))
    return texts.withColumn("digest", text_digest(F.col("text")))


class KeyStats(NamedTuple):
    """The corpus-wide count and first occurrence of each key.

    ``homes`` encodes the first occurrence as a block id and a position within that block. It is -1
    for keys that occur only once.
    """

    counts: np.ndarray
    homes: np.ndarray


KeyStatsLookup = Callable[[np.ndarray], KeyStats]


@dataclass(frozen=True)
class TextBlocks:
    """A corpus partitioned into size-bounded blocks, with duplicate texts in the same block.

    Attributes:
        texts: One materialized row per distinct text: ``digest``, ``first_id`` and ``copies``.
    """

    texts: DataFrame
    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        """Hash-partition the output of ``with_digest`` into blocks by digest."""
        spark = rows.sparkSession
        ship_library(spark)
        size_bytes = F.sum(F.length("text") + _ROW_BYTES).alias("weight")
        texts = rows.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), size_bytes
        )
        texts = materialize(texts, "texts")
        distinct_bytes = (
            texts.agg(F.sum(F.col("weight") / F.col("copies"))).first()[0] or 0
        )
        num_blocks = max(
            shuffle_partitions(spark), int(distinct_bytes // block_bytes) + 1
        )

        skewed = texts.filter((F.col("copies") > 1) & (F.col("weight") > _HEAVY_BYTES))
        skewed = materialize(
            skewed.select("digest", "first_id", F.lit(True).alias("heavy")), "heavy"
        )
        flagged = join_many_to_one(rows, skewed, "digest", "left")
        first_copies = flagged.filter(
            F.col("heavy") & F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
        retained = flagged.filter(F.col("heavy").isNull()).unionByName(
            first_copies.distinct()
        )
        block_id = F.pmod(F.xxhash64("digest"), F.lit(num_blocks)).alias("block")
        partitioned = retained.select(block_id, "doc_id", "digest", "text")
        return cls(texts.drop("weight"), partitioned, num_blocks)

    def with_census(
        self,
        extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
        process_block: Callable[[pa.RecordBatch, KeyStatsLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across all blocks, then process each block with its keys' global statistics.

        Both callbacks receive a block's distinct texts, each with its smallest ``doc_id``, in an
        order that is deterministic across task retries.

        Args:
            extract_keys: Returns the block's 64-bit key hashes and, for each, a position less than
                ``POSITIONS_PER_BLOCK``.
            process_block: Returns the block's result. It can look up ``KeyStats`` for any of the
                block's keys.
        """
        num_buckets = self.count

        def count_block_keys(rows: pa.Table) -> pa.Table:
            hashes, positions = extract_keys(_deduplicate_texts(rows))
            return _build_block_key_counts(
                rows["block"][0].as_py(), _bucketed_keys(hashes, num_buckets), positions
            )

        def process_with_stats(rows: pa.Table, stats: pa.Table) -> pa.Table:
            return process_block(
                _deduplicate_texts(rows),
                lambda hashes: _lookup_key_stats(
                    stats, _bucketed_keys(hashes, num_buckets)
                ),
            )

        partial_counts = self.rows.groupBy("block").applyInArrow(
            count_block_keys,
            "bucket long, block long, tails binary, counts binary, places binary",
        )
        key_stats = partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_key_counts,
            "block long, bucket long, tails binary, counts binary, homes binary",
        )
        cogrouped = self.rows.groupBy("block").cogroup(key_stats.groupBy("block"))
        return cogrouped.applyInArrow(process_with_stats, schema)


def _deduplicate_texts(rows: pa.Table) -> pa.RecordBatch:
    order = pc.sort_indices(rows, [("doc_id", "ascending"), ("digest", "ascending")])
    digests = rows["digest"].take(order).combine_chunks().dictionary_encode()
    first_indices = np.unique(digests.indices.to_numpy(), return_index=True)[1]
    return rows.take(order.take(first_indices)).combine_chunks().to_batches()[0]


def _bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys with the bucket id in the high 32 bits, followed by the hash's low 32 bits.

    Bucket sizes are bounded, so collisions are rare.
    """
    return (
        ((hashes >> 32) * np.uint64(num_buckets) >> 32) << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _build_block_key_counts(
    block_id: int, keys: np.ndarray, positions: np.ndarray
) -> pa.Table:
    order = np.argsort(keys)
    keys = keys[order]
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    positions = np.minimum.reduceat(positions[order], key_offsets[:-1])
    row_offsets = run_offsets(keys >> 32)
    return pa.table(
        {
            "bucket": keys[row_offsets[:-1]] >> 32,
            "block": np.full(len(row_offsets) - 1, block_id),
            "tails": to_binary(keys.astype(np.uint32), row_offsets),
            "counts": to_binary(
                np.minimum(np.diff(key_offsets), 255).astype(np.uint8), row_offsets
            ),
            "places": to_binary(positions.astype(np.uint16), row_offsets),
        }
    )


def _aggregate_key_counts(announced: pa.Table) -> pa.Table:
    low_bits, row_offsets = from_binary(announced["tails"], np.uint32)
    locations = np.repeat(
        announced["block"].to_numpy() * POSITIONS_PER_BLOCK, np.diff(row_offsets)
    )
    locations += from_binary(announced["places"], np.uint16)[0]
    sorted_keys = np.sort(
        low_bits.astype(np.uint64) << 32 | np.arange(len(low_bits), dtype=np.uint64)
    )
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    key_offsets = run_offsets(sorted_keys >> 32)

    counts = from_binary(announced["counts"])[0].astype(np.uint32)
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], key_offsets[:-1]), np.diff(key_offsets)
    )
    locations[order] = np.repeat(
        np.minimum.reduceat(locations[order], key_offsets[:-1]), np.diff(key_offsets)
    )
    duplicates = np.flatnonzero(counts > 1)
    row_offsets = np.searchsorted(duplicates, row_offsets)
    columns = {"tails": low_bits, "counts": counts, "homes": locations}
    packed = {
        name: to_binary(values[duplicates], row_offsets)
        for name, values in columns.items()
    }
    stats = pa.table(
        {"block": announced["block"], "bucket": announced["bucket"], **packed}
    )
    return stats.filter(np.diff(row_offsets) > 0)


def _lookup_key_stats(stats: pa.Table, keys: np.ndarray) -> KeyStats:
    low_bits, row_offsets = from_binary(stats["tails"], np.uint32)
    duplicate_keys = (
        np.repeat(stats["bucket"].to_numpy() << 32, np.diff(row_offsets)) | low_bits
    )
    indices = (
        pc.index_in(pa.array(keys), pa.array(duplicate_keys)).fill_null(-1).to_numpy()
    )
    counts = np.append(from_binary(stats["counts"], np.uint32)[0], 1)
    return KeyStats(
        counts[indices],
        np.append(from_binary(stats["homes"], np.int64)[0], -1)[indices],
    )

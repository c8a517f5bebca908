"""Detect documents that contain benchmark items, even with their sentences reordered.

Short token n-grams (seeds) are the join keys between documents and items. If the shared seeds could
cover enough of an item, greedy string tiling measures the document's actual coverage of it.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from leadledger.llm.tasks import (
    bounded_batches,
    integer_id,
    ship_library,
    materialize,
    utf8,
)
from leadledger.llm.tiling import greedy_tiles, window_hashes
from leadledger.llm.words import Words

# Bytes of benchmark text indexed and broadcast at a time. The index is about six times this size.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 24
_JOIN_BATCH_SIZE = 1 << 20
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_start", "item_start", "length")]
)
_LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(_TILE_TYPE)),
    ]
)
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, coverage: double, "
    "tiles: array<struct<doc_start: long, item_start: long, length: long>>>>"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """The minimum overlap with a benchmark item for a document to count as contaminated.

    Attributes:
        min_match: Minimum tile length in tokens. Shorter items never match.
        min_coverage: Minimum fraction of the item's tokens that tiles must cover.
        min_tokens: Minimum number of tokens that tiles must cover, capped at the item's length.
            This prevents false positives where two common phrases cover half of a short item.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 12

    def tokens_needed(self, item_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of covered tokens required for each item size."""
        return np.maximum(
            item_sizes * self.min_coverage, np.minimum(item_sizes, self.min_tokens)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Check the full text of each document against every benchmark item (``item_id``, ``text``).

    Tokens are case-insensitive runs of letters and digits. The benchmark is sized first and then
    broadcast in blocks of about ``block_bytes``, so the corpus is scanned without a shuffle.

    Null or empty texts and items never match. Each document row produces one output row,
    regardless of its id. Benchmark items are deduplicated by id and text.

    Returns:
        ``doc_id``, ``contaminated``, the maximum ``coverage`` across leaks (0 if there are none),
        and ``leaks`` sorted by item: ``item_id``, ``coverage`` and ``tiles``, measured in tokens.
    """
    texts = documents.select(F.col(id_column).alias("row"), utf8(text_column))
    return _with_leaks(texts, benchmark, overlap, block_bytes).select(
        F.col("row").alias("doc_id"),
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_sort("leaks").alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    *,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    texts = documents.select(F.struct("*").alias("row"), utf8(text_column))
    annotated = _with_leaks(texts, benchmark, overlap, block_bytes)
    return annotated.filter(F.size("leaks") == 0).select("row.*")


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of each text in it."""
    normalized = [
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("\n".join(normalized).encode("utf-32-le"), "<u4")
    code_points = np.where(
        _token_character_mask()[code_points], code_points, 0x20
    ).astype("<u4")
    code_points[
        lengths_to_offsets([len(text) + 1 for text in normalized])[1:-1] - 1
    ] = 0x0A
    cleaned = code_points.tobytes().decode("utf-32-le").encode().split(b"\n")
    words = Words(pa.array(cleaned[: len(normalized)], pa.binary()))
    return words.hashes(), words.offsets


class SeedIndex:
    """A sorted inverted index of the seeds in one block of benchmark items."""

    def __init__(self, items: pa.Table, overlap: OverlapThresholds) -> None:
        self._overlap = overlap
        self._item_ids = items["item_id"].to_pylist()
        self._tokens, self._offsets = tokenize(items["text"].combine_chunks())
        self._needed = overlap.tokens_needed(np.diff(self._offsets))
        self._items = lengths_to_segment_ids(np.diff(self._offsets)).astype(np.int32)

        hashes = window_hashes(self._tokens, overlap.min_match)
        positions = np.flatnonzero(
            self._items[: len(hashes)] == self._items[overlap.min_match - 1 :]
        )
        self._places = positions[np.argsort(hashes[positions])]
        self._seeds, first_indices = np.unique(hashes[self._places], return_index=True)
        self._seed_offsets = np.append(first_indices, len(positions))
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._seeds >> (64 - _FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id, coverage and tiles of the benchmark items matched in each text."""
        tokens, offsets = tokenize(texts)
        matches = [[] for _ in range(len(texts))]
        for row, item_index in self._candidates(tokens, offsets):
            item = self._tokens[
                self._offsets[item_index] : self._offsets[item_index + 1]
            ]
            tiles = greedy_tiles(
                tokens[offsets[row] : offsets[row + 1]], item, self._overlap.min_match
            )
            covered = sum(tile.length for tile in tiles)
            if covered >= self._needed[item_index]:
                matches[row].append(
                    (self._item_ids[item_index], covered / len(item), sorted(tiles))
                )
        return matches

    def _candidates(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text index, item index) pairs whose shared seeds cover enough item tokens.

        Seed coverage is an upper bound on tile coverage, so no matches are missed.
        """
        seed_length = self._overlap.min_match
        hashes = window_hashes(tokens, seed_length)
        starts = np.flatnonzero(self._filter[hashes >> (64 - _FILTER_BITS)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        seeds = np.minimum(
            np.searchsorted(self._seeds, hashes[starts]), len(self._seeds) - 1
        )
        is_match = (self._seeds[seeds] == hashes[starts]) & (
            starts + seed_length <= offsets[rows + 1]
        )
        rows, seeds = np.divmod(np.unique((rows << 32 | seeds)[is_match]), 1 << 32)

        # A common phrase can match thousands of items, so join texts in batches to limit fan-out.
        counts = self._seed_offsets[seeds + 1] - self._seed_offsets[seeds]
        row_offsets = run_offsets(rows)
        for text_slice in bounded_slices(
            segment_sums(counts, row_offsets), _JOIN_BATCH_SIZE
        ):
            batch = slice(row_offsets[text_slice.start], row_offsets[text_slice.stop])
            positions = self._places[
                concat_ranges(self._seed_offsets[seeds[batch]], counts[batch])
            ]
            joined = np.sort(np.repeat(rows[batch], counts[batch]) << 32 | positions)
            text_indices, positions = np.divmod(joined, 1 << 32)
            pair_offsets = run_offsets(text_indices, self._items[positions])
            covered = segment_sums(
                np.minimum(
                    np.diff(joined, append=joined[-1] + seed_length), seed_length
                ),
                pair_offsets,
            )
            text_indices = text_indices[pair_offsets[:-1]]
            item_indices = self._items[positions[pair_offsets[:-1]]]
            is_candidate = covered >= self._needed[item_indices]
            yield from zip(
                text_indices[is_candidate].tolist(),
                item_indices[is_candidate].tolist(),
                strict=True,
            )


@cache
def _token_character_mask() -> np.ndarray:
    """Return a mask of the code points that are Unicode letters, combining marks or numbers."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)


def _with_leaks(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapThresholds, block_bytes: int
) -> DataFrame:
    spark = texts.sparkSession
    ship_library(spark)
    items = benchmark.select(integer_id("item_id", "item_id"), utf8("text"))
    items = items.filter(F.length("text") > 0).distinct()
    num_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes)

    texts = texts.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    for block_id in range(num_blocks):
        # Materialize between blocks so that executors hold only one index in memory at a time.
        texts = materialize(texts, "searched") if block_id else texts
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = spark.sparkContext.broadcast(SeedIndex(block_items.toArrow(), overlap))
        texts = texts.withColumn("leaks", F.concat("leaks", _search_leaks(index)))
    return texts


def _search_leaks(index: Broadcast[SeedIndex]) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def benchmark_leaks(texts: pa.Array) -> pa.Array:
        batches = bounded_batches([pa.record_batch({"text": texts})])
        matches = [
            leaks for batch in batches for leaks in index.value.leaks(batch["text"])
        ]
        return pa.array(matches, pa.list_(_LEAK_TYPE))

    return benchmark_leaks("text")

"""Near-duplicate detection by Jaccard similarity of word shingles, using a parity-sketch join.

1. Deduplicate identical texts, compute their parity sketches and count part frequencies across the
   corpus. A text with enough unique parts cannot have a near duplicate and is pruned.
2. Assign each remaining text to a bucket for each of its rarest parts. Parts that first occur in
   the same text share a bucket, so two near duplicates are compared once, not once per part.
3. Verify buckets in bounded tiles, emitting only edges that merge components. A large bucket is
   first split into slices that all include its pivot, the most representative text. Only texts
   still unconnected to the pivot are then compared against the whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary,
)
from leadledger.llm.blocks import (
    BLOCK_BYTES,
    POSITIONS_PER_BLOCK,
    KeyStatsLookup,
    TextBlocks,
    with_digest,
    text_digest,
)
from leadledger.llm.components import connected_components, with_root
from leadledger.llm.parity import PartSketches, shingle_sets, spanning_links
from leadledger.llm.tasks import (
    bounded_batches,
    materialize,
    utf8,
    group_aligned_batches,
)
from leadledger.operators.frames import join_many_to_one, top_per_key

# Target number of texts per bucket slice. A long text is weighted as several.
SLICE_TEXTS = 128
_SHINGLES_PER_TEXT = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_texts: int = SLICE_TEXTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    There are no false negatives. Shingles are compared by 64-bit hashes.

    A text that is null or has no words never matches, even against exact duplicates. Each input
    row produces one output row and is matched on its own text, even if its id is duplicated. A row
    with a null id can still connect other rows, but never supplies the component id.

    Returns:
        A DataFrame with ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    rows = with_digest(documents, id_column, text_column)
    groups = _text_groups(TextBlocks.deal(rows, block_bytes), similarity, slice_texts)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return join_many_to_one(rows.drop("text"), groups, "digest").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each group to one row with its smallest id, keeping all rows without words."""
    blocks = TextBlocks.deal(with_digest(documents, id_column, text_column))
    canonical_texts = (
        _text_groups(blocks, similarity).filter("leads").join(blocks.texts, "digest")
    )
    rows = documents.select(F.struct("*").alias("row"), text_digest(utf8(text_column)))
    rows = join_many_to_one(rows, canonical_texts, "digest")
    # Only exact duplicates need ranking, so all other rows avoid a second shuffle.
    skip_ranking = (F.col("copies") == 1) | (F.col("n_shingles") == 0)
    min_id_rows = rows.filter(
        ~skip_ranking & F.col("row")[id_column].eqNullSafe(F.col("first_id"))
    )
    deduplicated = top_per_key(
        min_id_rows, ["digest"], [F.xxhash64(F.to_json("row"))], 1
    )
    return (
        rows.filter(skip_ranking)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _text_groups(
    blocks: TextBlocks, similarity: SimilarityConfig, slice_texts: int = SLICE_TEXTS
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``leads`` for each ``digest``.

    ``leads`` is true for the canonical text of each group.
    """
    texts = blocks.with_census(
        partial(_part_keys, similarity=similarity),
        partial(_choose_buckets, similarity=similarity),
        "digest binary, doc_id long, n_shingles long, own_parts long, "
        "buckets array<long>, shingles binary",
    )
    # Texts with fewer unique parts get smaller node ids, so they become the pivots and roots.
    node_prefix = F.shiftleft(F.least("own_parts", F.lit(63)), 57)
    texts = materialize(
        texts.withColumn("node", node_prefix + F.monotonically_increasing_id()), "sets"
    )
    weight = (1 + F.col("n_shingles") / _SHINGLES_PER_TEXT) / slice_texts
    members = texts.select(
        "node", weight.alias("weight"), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight")).alias("slices"),
        F.min("node").alias("pivot"),
    )
    buckets = materialize(buckets.filter("size > 1"), "buckets")

    tiles = _slice_tiles(join_many_to_one(members, buckets, "bucket"))
    roots = connected_components(_verify_candidates(tiles, texts, similarity))
    large_buckets = buckets.filter("slices > 1")
    if not large_buckets.isEmpty():
        tiles = _unconnected_tiles(
            join_many_to_one(members, large_buckets, "bucket"), roots
        )
        roots = connected_components(
            _verify_candidates(tiles, texts, similarity).union(roots)
        )

    labelled = with_root(texts, roots, "node", "label")
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    canonical_texts = (
        labelled.filter(F.size("buckets") > 0)
        .groupBy("label")
        .agg(F.min(sort_key).alias("first"))
    )
    canonical = F.coalesce("first", sort_key)
    return join_many_to_one(labelled, canonical_texts, "label", "left").select(
        "digest",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        (canonical["digest"] == F.col("digest")).alias("leads"),
    )


def _sketch_block(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, PartSketches]:
    """Compute shingle hashes, offsets and sketches for a block's texts in bounded batches."""
    hashes, sizes, sketches = [], [], []
    for batch in bounded_batches([block]):
        batch_hashes, offsets = shingle_sets(batch["text"], similarity.words)
        batch_sketches = PartSketches.of(batch_hashes, offsets, similarity.percent)
        sketches.append(
            batch_sketches._replace(sets=batch_sketches.sets + sum(map(len, sizes)))
        )
        hashes.append(batch_hashes)
        sizes.append(np.diff(offsets))
    block_sketches = PartSketches(*map(np.concatenate, zip(*sketches, strict=True)))
    return (
        np.concatenate(hashes),
        lengths_to_offsets(np.concatenate(sizes)),
        block_sketches,
    )


def _part_keys(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    sketches = _sketch_block(block, similarity)[2]
    return sketches.keys, np.repeat(sketches.sets % POSITIONS_PER_BLOCK, sketches.sizes)


def _choose_buckets(
    block: pa.RecordBatch, look_up: KeyStatsLookup, similarity: SimilarityConfig
) -> pa.Table:
    """Assign texts to candidate buckets, keeping shingles only for texts that have a bucket."""
    hashes, offsets, sketches = _sketch_block(block, similarity)
    counts, first_positions = look_up(sketches.keys)
    parts, sketch_ids = sketches.rarest_shared_parts(counts)
    order = np.lexsort((first_positions[parts], sketches.sets[sketch_ids]))
    rows = sketches.sets[sketch_ids][order]
    buckets = first_positions[parts][order]
    run_starts = run_offsets(rows, buckets)[:-1]
    bucket_offsets = np.searchsorted(rows[run_starts], np.arange(len(offsets))).astype(
        np.int32
    )

    sizes = np.diff(offsets)
    retained_sizes = sizes * (np.diff(bucket_offsets) > 0)
    unique_part_counts = np.bincount(
        sketches.sets,
        segment_sums(counts == 1, lengths_to_offsets(sketches.sizes)),
        len(sizes),
    )
    return pa.table(
        {
            "digest": block["digest"],
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "own_parts": unique_part_counts.astype(np.int64),
            "buckets": pa.ListArray.from_arrays(bucket_offsets, buckets[run_starts]),
            "shingles": to_binary(
                hashes[concat_ranges(offsets[:-1], retained_sizes)],
                lengths_to_offsets(retained_sizes),
            ),
        }
    )


def _slice_id(slice_count_column: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(slice_count_column))


def _slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket slice, replicating the bucket's pivot to every slice."""
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    is_pivot = F.col("node") == F.col("pivot")
    slices = F.when(is_pivot, all_slices).otherwise(F.array(_slice_id("slices")))
    return members.withColumn("slice", F.explode(slices)).select(
        F.xxhash64("bucket", "slice").alias("tile"),
        "node",
        F.col("node").alias("label"),
        F.lit(True).alias("probe"),
        F.lit(True).alias("target"),
    )


def _unconnected_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that pair each text not connected to the pivot with the rest of its bucket."""
    members = with_root(
        with_root(members, roots, "node", "label"), roots, "pivot", "pivot_label"
    )
    members = members.withColumn("stray", F.col("label") != F.col("pivot_label"))
    slice_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("stray"), F.col("weight")))).alias("stray_slices"),
        F.ceil(F.sum(F.when(~F.col("stray"), F.col("weight")))).alias("other_slices"),
    )
    # Slices of unconnected texts come first. Each is paired with itself and every later slice.
    is_unconnected = F.col("stray")
    unconnected_slices = F.col("stray_slices")
    slice_id = F.when(is_unconnected, _slice_id("stray_slices")).otherwise(
        unconnected_slices + _slice_id("other_slices")
    )
    last_paired_slice = (
        F.when(is_unconnected, unconnected_slices + F.col("other_slices")).otherwise(
            unconnected_slices
        )
        - 1
    )
    paired_slice = F.explode(F.sequence(F.lit(0), last_paired_slice))
    return (
        join_many_to_one(members, slice_counts.filter(unconnected_slices > 0), "bucket")
        .select(
            "bucket", "node", "label", slice_id.alias("own"), paired_slice.alias("met")
        )
        .select(
            F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias(
                "tile"
            ),
            "node",
            "label",
            (F.col("own") <= F.col("met")).alias("probe"),
            (F.col("own") >= F.col("met")).alias("target"),
        )
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare shingle sets per tile and return edges (``high``, ``low``) between matched labels."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in group_aligned_batches(batches, "tile"):
            hashes, offsets = from_binary(batch["shingles"], np.uint64)
            columns = [np.split(hashes, offsets[1:-1])]
            columns += [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("label", "probe", "target")
            ]
            edges = []
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                edges += spanning_links(
                    *(column[start:end] for column in columns), similarity.percent
                )
            high, low = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"high": high, "low": low})

    shingles = texts.filter(F.size("buckets") > 0).select("node", "shingles")
    tile_shingles = (
        join_many_to_one(tiles, shingles, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tile_shingles.mapInArrow(find_edges, "high long, low long")

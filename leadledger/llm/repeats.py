"""Exact substring deduplication: remove passages found in earlier documents, using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so windows are sharded such that identical
windows are co-located:

1. Each window contains an anchor. A window whose anchor occurs nowhere else is unique.
2. The remaining windows are partitioned by a ``route`` key derived from their anchor. A rare
   anchor is keyed by the text chunk where it first occurs, so a copied passage stays intact and
   lands in the same shard as its original.
3. Passages are deduplicated, and a suffix array and Burrows-Wheeler transform are built per shard.
   Interval expansion then groups identical windows to find the earliest document for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.anchors import Anchors, find_anchors
from leadledger.llm.arrays import (
    bounded_slices,
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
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
from leadledger.llm.bwt import min_over_equal_windows
from leadledger.llm.tasks import (
    BATCH_BYTES,
    bounded_batches,
    materialize,
    group_aligned_batches,
)
from leadledger.operators.frames import join_many_to_one

# Passage bytes per suffix array. Small shards can be sorted within the CPU cache.
SHARD_BYTES = (1 << 16) - 1

_CHUNK_BYTES = 512
# Anchors found in more texts than this get their own route, so no chunk becomes a hot key.
_MAX_RARE_COUNT = 64
_NO_DOCUMENT = np.iinfo(np.int64).max
_PASSAGES_SCHEMA = "digest binary, doc_id long, start long, route long, text binary"
_OCCURRENCES_SCHEMA = "digest binary, start long, end long, holder long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeats(
    documents: DataFrame,
    min_length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a smaller id.

    Texts are compared as unmodified UTF-8 bytes. Matches never span document boundaries, and
    repeats within a single document are preserved.

    Null text is treated as empty. Each input row produces one output row. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching.

    Returns:
        ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``)
        and the ``kept`` bytes. ``kept`` is binary because a span may end mid-character.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    hashed_docs = with_digest(documents, id_column, text_column)
    long_enough = F.length("text") >= min_length
    blocks = TextBlocks.deal(
        hashed_docs.filter(long_enough & F.col("doc_id").isNotNull()), block_bytes
    )
    choices = max((min_length - 5) // 3, 1)
    passages = blocks.with_census(
        partial(_anchor_keys, window=min_length, choices=choices),
        partial(_find_candidate_passages, window=min_length, choices=choices),
        _PASSAGES_SCHEMA,
    )
    duplicate_spans = (
        _find_first_occurrences(
            materialize(passages, "passages"), min_length, choices, shard_bytes
        )
        .filter(F.col("holder") < F.col("doc_id"))
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    spans_by_digest = materialize(
        blocks.texts.join(duplicate_spans, "digest", "left"), "repeats"
    )

    # Only the first copy of each text was searched. Later copies are exact duplicates of it.
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length("text").alias("end"))
    )
    spans = F.when(F.col("doc_id") > F.col("first_id"), full_span).when(
        F.col("doc_id") == F.col("first_id"), F.col("spans")
    )
    docs_with_spans = join_many_to_one(hashed_docs, spans_by_digest, "digest", "left")
    return docs_with_spans.select("doc_id", "text", spans.alias("spans")).mapInArrow(
        lambda batches: map(_remove_spans, bounded_batches(batches)),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _passage_key() -> Column:
    return text_digest(F.concat(F.format_string("%d:", "route").cast("binary"), "text"))


def _anchor_keys(
    block: pa.RecordBatch, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct anchor hashes and their chunk indices within the block."""
    anchors = find_anchors(*from_binary(block["text"]), window, choices)
    is_first = ~anchors.recur_in_text()
    return (
        anchors.hashes[is_first],
        anchors.starts[is_first] // _CHUNK_BYTES % POSITIONS_PER_BLOCK,
    )


def _find_candidate_passages(
    block: pa.RecordBatch, look_up: KeyStatsLookup, window: int, choices: int
) -> pa.Table:
    """Return runs of windows that share a route and whose anchors also occur in other texts.

    Windows of a frequent or recurring anchor form separate passages. These short passages are
    mostly identical, so deduplicating them eliminates most boilerplate and periodic text.
    """
    anchors = find_anchors(*from_binary(block["text"]), window, choices)
    counts, first_chunks = look_up(anchors.hashes)
    is_shared = counts > 1
    anchors = Anchors(*(column[is_shared] for column in anchors))
    is_frequent = counts[is_shared] > _MAX_RARE_COUNT
    routes = np.where(
        is_frequent, anchors.hashes.view(np.int64), first_chunks[is_shared]
    )

    cumulative_gaps = (
        anchors.starts - lengths_to_offsets(anchors.ends - anchors.starts)[:-1]
    )
    runs = run_offsets(
        anchors.rows, routes, cumulative_gaps, np.cumsum(anchors.recur_in_text())
    )
    first_idx, last_idx = runs[:-1], runs[1:] - 1
    merged_runs = Anchors(
        anchors.rows[first_idx],
        routes[first_idx],
        anchors.starts[first_idx],
        anchors.ends[last_idx],
    )
    return _extract_passages(block, merged_runs, window)


def _extract_passages(texts: pa.RecordBatch, runs: Anchors, window: int) -> pa.Table:
    """Extract the bytes covered by each run of windows, using the run's hash as its route."""
    data, offsets = from_binary(texts["text"])
    lengths = runs.ends - runs.starts + window - 1
    # Gather in bounded chunks, as overlapping passages can be several times the input size.
    chunks = [
        to_binary(
            data[concat_ranges(runs.starts[run_slice], lengths[run_slice])],
            lengths_to_offsets(lengths[run_slice]),
        )
        for run_slice in bounded_slices(lengths, BATCH_BYTES)
    ]
    return pa.table(
        {
            "digest": texts["digest"].take(runs.rows),
            "doc_id": texts["doc_id"].take(runs.rows),
            "start": runs.starts - offsets[runs.rows],
            "route": runs.hashes.view(np.int64),
            "text": pa.chunked_array(chunks, pa.binary()),
        }
    )


def _find_first_occurrences(
    passages: DataFrame, window: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Return spans by text ``digest``, each with the earliest document containing it (``holder``).

    Passages of a route that exceeds the shard size are treated as texts and recursively
    repartitioned by longer anchors. Recursion stops at the latest when an anchor is a full window.
    """
    route_prefix = F.format_string("%d:", "route").cast("binary")
    passage_key = text_digest(F.concat(route_prefix, "text"))
    deduplicated = passages.groupBy("route", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct = materialize(deduplicated, "distinct-passages").withColumn(
        "digest", passage_key
    )
    sizes = distinct.groupBy("route").agg(F.sum(F.length("text")).alias("size"))
    oversized_routes = sizes.filter(
        (F.col("size") > shard_bytes) & F.lit(choices > 1)
    ).select("route")
    oversized_routes = materialize(oversized_routes, "crowded-routes")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, window) for shard in _iter_shards(batches, shard_bytes)
        )

    searchable = join_many_to_one(distinct, oversized_routes, "route", "left_anti")
    by_route = searchable.repartition("route").sortWithinPartitions("route")
    occurrences = by_route.mapInArrow(search_partition, _OCCURRENCES_SCHEMA)
    if not oversized_routes.isEmpty():
        reduced_choices = -(-choices // 4)

        def split_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches):
                anchors = find_anchors(
                    *from_binary(batch["text"]), window, reduced_choices
                )
                yield from _extract_passages(batch, anchors, window).to_batches()

        to_split = join_many_to_one(distinct, oversized_routes, "route", "left_semi")
        sub_passages = to_split.mapInArrow(split_passages, _PASSAGES_SCHEMA)
        sub_occurrences = _find_first_occurrences(
            materialize(sub_passages, "passages"), window, reduced_choices, shard_bytes
        )
        occurrences = occurrences.unionByName(sub_occurrences.drop("doc_id"))

    locations = passages.select(
        "digest", "doc_id", F.col("start").alias("at"), passage_key.alias("passage")
    )
    spans = join_many_to_one(
        locations, occurrences.withColumnRenamed("digest", "passage"), "passage"
    )
    return spans.selectExpr(
        "digest", "doc_id", "at + start AS start", "at + end AS end", "holder"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by route into shards, without splitting any route."""
    for batch in group_aligned_batches(batches, "route"):
        route_offsets = run_offsets(batch["route"].to_numpy())
        sizes = segment_sums(pc.binary_length(batch["text"]).to_numpy(), route_offsets)
        for route_slice in bounded_slices(sizes, shard_bytes):
            yield batch[
                route_offsets[route_slice.start] : route_offsets[route_slice.stop]
            ]


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    text, offsets = from_binary(shard["text"])
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    rows = lengths_to_segment_ids(window_counts)
    # Windows that cross a passage boundary belong to no document and keep the sentinel id.
    doc_ids = np.full(len(text), _NO_DOCUMENT)
    doc_ids[starts] = shard["doc_id"].to_numpy()[rows]
    first_doc_ids = min_over_equal_windows(text, doc_ids, window)[starts]

    runs = run_offsets(rows, first_doc_ids)
    rows = rows[runs[:-1]]
    return pa.record_batch(
        {
            "digest": shard["digest"].take(rows),
            "start": starts[runs[:-1]] - offsets[rows],
            "end": starts[runs[1:] - 1] - offsets[rows] + window,
            "holder": first_doc_ids[runs[:-1]],
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans in each text and remove the bytes they cover."""
    data, offsets = from_binary(batch["text"])
    flat_spans = batch["spans"].flatten()
    rows = lengths_to_segment_ids(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = offsets[rows] + rows
    starts, ends = (
        flat_spans.field(name).to_numpy() + padded_offsets for name in ("start", "end")
    )
    starts, ends = np.sort(starts), np.sort(ends)
    runs = run_offsets(np.cumsum(starts > np.roll(ends, 1)))
    rows, padded_offsets = rows[runs[:-1]], padded_offsets[runs[:-1]]
    starts = starts[runs[:-1]] - padded_offsets
    ends = ends[runs[1:] - 1] - padded_offsets

    boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([starts, ends], type=_SPAN_TYPE)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary(
                retained_bytes,
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )

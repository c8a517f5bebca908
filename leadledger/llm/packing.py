"""Sequence packing for training examples under multiple capacity constraints.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each chunk of an
example has a demand vector: its tokens, one segment and its loss tokens. A sequence is filled
greedily with the chunk that fits and has the largest dot product with the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import lengths_to_offsets, to_binary
from leadledger.llm.bpe import (
    ENCODER_BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from leadledger.llm.tasks import bounded_batches, integer_id, ship_library, utf8

# Number of tokens a task buffers before packing. Larger pools reduce padding.
POOL_TOKENS = 8_000_000

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence.

    Attributes:
        tokens: The context length.
        segments: Maximum number of chunks, each of which needs its own attention block.
        loss_tokens: Maximum number of tokens included in the loss. Bounds the memory for logits.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenise examples and assign every token to exactly one sequence.

    An example consists of its prompt (excluded from the loss), its text and ``end_id``, in that
    order. It is split only if it exceeds a limit by itself. Each task packs its own partition in
    bounded pools, so there is no shuffle and a failed task can simply be retried.

    Null texts and prompts are treated as empty, leaving just ``end_id`` if both are null. Every
    input row is packed, even if its id is null or duplicated. Chunks with equal demands are placed
    in input order.

    Returns:
        One row per chunk: ``doc_id``, ``start`` (token offset within the example), ``length``,
        ``loss_tokens`` (number of trailing tokens included in the loss), ``doc_tokens``, ``ids``
        (little-endian uint32), ``sequence_id`` (unique, not consecutive) and ``offset`` within
        that sequence.
    """
    spark = examples.sparkSession
    ship_library(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer.value)
        chunk_batches = (
            _tokenize_and_split(batch, encoder, end_id, limits)
            for batch in bounded_batches(batches, ENCODER_BATCH_BYTES)
        )
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(chunk_batches, pool_tokens):
            lengths = pool["length"].to_numpy()
            loss_lengths = pool["loss_tokens"].to_numpy()
            sequence_ids, offsets = place(lengths, loss_lengths, limits)
            pool = pool.append_column("sequence_id", [sequence_ids + next_id])
            yield from pool.append_column("offset", [offsets]).to_batches()
            next_id += int(sequence_ids.max()) + 1

    prompt = [utf8(prompt_column).alias("prompt")] if prompt_column else []
    texts = examples.select(integer_id(id_column), utf8(text_column), *prompt)
    return texts.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training sequences.

    A sequence is padded to the context length, unless its own length is a power of two.

    Returns:
        A DataFrame with ``sequence_id``, ``ids``, ``padding`` and ``segments`` (sorted by offset).
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(segment)).alias("segments"),
        F.sum("length").alias("used"),
    )
    padding = F.when(F.bit_count("used") == 1, 0).otherwise(
        limits.tokens - F.col("used")
    )
    ids = F.aggregate("segments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_bytes = ((F.col("used") + padding) * 4).cast("int")
    return sequences.select(
        "sequence_id",
        F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        padding.alias("padding"),
        F.transform("segments", lambda chunk: chunk.dropFields("ids")).alias(
            "segments"
        ),
    )


def place(
    lengths: np.ndarray, loss_lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a sequence id and offset using the dot-product heuristic.

    Demands are normalised by the limits, and each dimension is weighted by its mean demand, so
    the tightest constraint has the most weight. Chunks with equal demands are scored as one group.
    """
    demands, group_ids, unplaced_counts = np.unique(
        np.column_stack([lengths, np.ones_like(lengths), loss_lengths]),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    queue = np.argsort(group_ids.ravel(), kind="stable")
    group_ends = np.cumsum(unplaced_counts)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    weighted_demands = (
        demands
        * np.average(demands, axis=0, weights=unplaced_counts)
        / capacity.astype(float) ** 3
    )
    tokens = demands[:, 0].copy()
    loss_tokens = demands[:, 2].copy()

    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_id = 0
    free_capacity = capacity
    num_placed = 0
    while num_placed < len(lengths):
        cutoff = (
            tokens.searchsorted(free_capacity[0], "right") if free_capacity[1] else 0
        )
        candidates = (
            (unplaced_counts[:cutoff] > 0) & (loss_tokens[:cutoff] <= free_capacity[2])
        ).nonzero()[0]
        if not len(candidates):
            sequence_id = sequence_id + 1
            free_capacity = capacity
            continue
        best_group = candidates[
            (weighted_demands[:cutoff] @ free_capacity)[candidates].argmax()
        ]
        chunk = queue[group_ends[best_group] - unplaced_counts[best_group]]
        sequence_ids[chunk], offsets[chunk] = (
            sequence_id,
            limits.tokens - free_capacity[0],
        )
        unplaced_counts[best_group] -= 1
        free_capacity = free_capacity - demands[best_group]
        num_placed = num_placed + 1
    return sequence_ids, offsets


def _split_example(
    total_length: int, prompt_length: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Split an example into maximal chunks, yielding (start, length, loss tokens) for each."""
    start = 0
    while start < total_length:
        loss_start = max(start, prompt_length)
        end = min(total_length, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(0, end - loss_start)
        start = end


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    prompt_lengths = np.zeros(len(batch), np.int64)
    if "prompt" in batch.column_names:
        prompt_ids, prompt_offsets = encoder.encode(batch["prompt"])
        prompt_lengths = np.diff(prompt_offsets)
        ids = np.insert(ids, np.repeat(offsets[:-1], prompt_lengths), prompt_ids)
        offsets = offsets + prompt_offsets

    total_lengths = np.diff(offsets)
    examples = enumerate(
        zip(total_lengths.tolist(), prompt_lengths.tolist(), strict=True)
    )
    chunks = [
        (row, *chunk)
        for row, sizes in examples
        for chunk in _split_example(*sizes, limits)
    ]
    rows, starts, lengths, loss_lengths = np.array(chunks, np.int64).T.copy()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_lengths,
            "doc_tokens": total_lengths[rows],
            "ids": to_binary(
                ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
        }
    )


def _iter_pools(
    chunk_batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    buffer, buffered_tokens = [], 0
    for batch in chunk_batches:
        buffer.append(batch)
        buffered_tokens += int(batch["length"].to_numpy().sum())
        if buffered_tokens >= pool_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

"""Document quality scoring using a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad from its own features and those of the previous and next lines.
A document's score is the length-weighted mean of its lines' forward-backward marginals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)
from leadledger.llm.random_fields import Forest, RandomField
from leadledger.llm.tasks import map_texts, utf8
from leadledger.llm.words import Lines, Words, duplicate_mask

# Byte classes whose counts per word are used as line features.
_BYTE_CLASSES = (
    b"#*$%&<>",
    b"|",
    b"!?",
    b".,;:",
    b"0123456789",
    b"\"'()+-/=@[\\]^_`{}~",
)
_UPPER_CASE = range(ord("A"), ord("Z") + 1)
_SHORT_WORD_BYTES = 3
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 9
# Labels are per document, so no training document contains a good/bad transition. Training chains
# are therefore built by concatenating runs of lines from different documents.
_RUN_LINES, _CHAIN_LINES = 3, 36


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4000,
    max_lines: int = 48,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RandomField:
    """Fit the model on a bounded sample of labelled documents, whose lines inherit their label.

    Rows with a null id or a label other than 0 or 1 are ignored. An id with both labels is treated
    as bad, and an id with several texts counts once. With no labels, the model predicts 0.5.

    Args:
        max_documents: Maximum sample size. Documents are sampled deterministically by id hash.
        max_lines: Maximum number of evenly spaced lines to sample from each document.
    """
    label = F.col(label_column).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("doc_id"))
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def featurize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        features, _, line_counts = line_features(texts)
        sample_sizes = np.minimum(line_counts, max_lines)
        rows = lengths_to_segment_ids(sample_sizes)
        lines = (
            lengths_to_offsets(line_counts)[rows]
            + concat_ranges(0, sample_sizes) * line_counts[rows] // sample_sizes[rows]
        )
        return {
            "lines": to_binary(
                features[lines].ravel(),
                lengths_to_offsets(sample_sizes) * _NUM_LINE_FEATURES,
            )
        }

    texts = documents.select(F.col(id_column).alias("doc_id"), utf8(text_column))
    featurized = map_texts(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        featurize_batch,
        "lines binary",
    )
    sample = (
        featurized.groupBy("doc_id", "label")
        .agg(F.max("lines").alias("lines"))
        .toArrow()
    )
    return _fit(sample.sort_by("doc_id"))


def score_documents(
    documents: DataFrame,
    model: RandomField,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document using only its full text, in one scan without a shuffle.

    A text that is null or has no words scores 0. Each input row produces one output row, so null
    and duplicate ids pass through.

    Returns:
        A DataFrame with ``doc_id``, ``score`` (0 to 1) and ``line_scores`` (one per line that
        contains a word).
    """

    def score_batch(texts: pa.Array) -> dict[str, object]:
        features, line_sizes, line_counts = line_features(texts)
        line_scores = model.marginals(
            Forest.of_chains(line_counts), _with_neighbours(features, line_counts)
        )
        weighted_sums = np.bincount(
            lengths_to_segment_ids(line_counts),
            line_scores * line_sizes,
            len(line_counts),
        )
        offsets = lengths_to_offsets(line_counts)
        return {
            "score": np.clip(
                weighted_sums / np.maximum(segment_sums(line_sizes, offsets), 1), 0, 1
            ),
            "line_scores": pa.ListArray.from_arrays(
                offsets.astype(np.int32), line_scores
            ),
        }

    texts = documents.select(F.col(id_column).alias("doc_id"), utf8(text_column))
    return map_texts(texts, score_batch, "score double, line_scores array<double>")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features per line, total word bytes per line and line count per text."""
    words = Words(texts)
    lines = Lines(words)
    offsets = lines.word_offsets
    word_counts = np.diff(lines.word_offsets)
    line_sizes = segment_sums(words.sizes, offsets)
    line_word_keys = (
        lengths_to_segment_ids(word_counts) * len(words.vocabulary) + words.ids
    )
    word_flags = (
        words.sizes <= _SHORT_WORD_BYTES,
        np.diff(line_word_keys, prepend=-1) == 0,
        duplicate_mask(line_word_keys),
        words.in_repeated_triple(),
    )
    features = [
        *(
            np.sqrt(np.minimum(words.count_bytes(byte_class, offsets) / word_counts, 4))
            for byte_class in _BYTE_CLASSES
        ),
        *(segment_sums(flags, offsets) / word_counts for flags in word_flags),
        words.count_bytes(_UPPER_CASE, offsets) / line_sizes,
        np.log(line_sizes / word_counts) / 2,
        np.log(word_counts) / 4,
        1 / word_counts,
        lines.is_repeat,
    ]
    return np.column_stack(features), line_sizes, lines.counts


def _with_neighbours(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, boundary flags and a bias term.

    At either end of a chain, the line's own features replace those of the missing neighbour.
    """
    lines = np.arange(len(features))
    positions = concat_ranges(0, lengths)
    is_first = positions == 0
    is_last = positions == np.repeat(lengths, lengths) - 1
    neighbour_features = [features[lines - ~is_first], features[lines + ~is_last]]
    return np.column_stack(
        [features, *neighbour_features, is_first, is_last, np.ones(len(lines))]
    )


def _fit(sample: pa.Table) -> RandomField:
    values, offsets = from_binary(sample["lines"], np.float64)
    features = values.reshape(-1, _NUM_LINE_FEATURES)
    line_counts = np.diff(offsets) // _NUM_LINE_FEATURES
    labels = np.repeat(sample["label"].to_numpy(), line_counts)

    run_ids = np.cumsum(concat_ranges(0, line_counts) % _RUN_LINES == 0)
    order = np.argsort(
        np.random.default_rng(0).permutation(len(run_ids) + 1)[run_ids], kind="stable"
    )
    chain_lengths = np.bincount(np.arange(len(order)) // _CHAIN_LINES)
    chain_features = _with_neighbours(features[order], chain_lengths)
    return RandomField.fit(
        Forest.of_chains(chain_lengths),
        chain_features,
        labels[order],
        edge_kinds=1,
        ridge=0.5,
    )

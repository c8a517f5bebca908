"""Vectorized word and line splitting for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadledger.llm.arrays import (
    dense_ids,
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    to_binary,
)


class Words:
    """The words of a non-null binary column, split on ASCII whitespace.

    Attributes:
        data, text_offsets: The concatenated bytes of all texts, and each text's byte offset.
        starts, sizes: Each word's offset in ``data``, and its length in bytes.
        offsets, counts: The index of each text's first word, and its word count.
        ids: Each word's index in ``vocabulary``, the distinct words of the batch.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.data, self.text_offsets = from_binary(texts)
        self.solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.solid[1:] & self.solid[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.solid & ~continues_word[:-1])
        self.sizes = np.flatnonzero(self.solid & ~continues_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        encoded = to_binary(
            self.data[self.solid], lengths_to_offsets(self.sizes)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.ids
        ]

    def count_bytes(
        self, byte_values: bytes | range, offsets: np.ndarray
    ) -> np.ndarray:
        """Count occurrences of ``byte_values`` per segment; ``offsets`` are word indices."""
        vocab_bytes, vocab_offsets = from_binary(self.vocabulary)
        return segment_sums(
            segment_sums(np.isin(vocab_bytes, list(byte_values)), vocab_offsets)[
                self.ids
            ],
            offsets,
        )

    def in_repeated_triple(self) -> np.ndarray:
        """Return a mask of the words that belong to a trigram repeated within the same text."""
        trigram_starts = np.flatnonzero(self.owners[:-2] == self.owners[2:])
        vocab_size = len(self.vocabulary)
        unigram_keys = (
            self.owners[trigram_starts] * vocab_size + self.ids[trigram_starts]
        )
        bigram_ids = dense_ids(unigram_keys * vocab_size + self.ids[trigram_starts + 1])
        trigram_ids = dense_ids(bigram_ids * vocab_size + self.ids[trigram_starts + 2])
        repeated_starts = trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        mask = np.zeros(len(self.ids), bool)
        mask[repeated_starts] = mask[repeated_starts + 1] = mask[
            repeated_starts + 2
        ] = True
        return mask


class Lines:
    """The non-blank lines of a batch of texts, split on line feeds.

    Attributes:
        offsets, counts: The index of each text's first line, and its line count.
        word_offsets: The index of each line's first word.
        is_repeat: Whether each line is an exact duplicate of an earlier line in the same text.
    """

    def __init__(self, words: Words) -> None:
        lines_by_text = pc.split_pattern(words.texts, "\n")
        lines = lines_by_text.flatten()
        text_ids = lengths_to_segment_ids(
            pc.list_value_length(lines_by_text).to_numpy()
        )
        # Every line except the last in each text is followed by one line feed.
        starts = (
            lengths_to_offsets(pc.binary_length(lines).to_numpy() + 1)[:-1] - text_ids
        )
        first_words = np.searchsorted(words.starts, starts)
        nonblank_indices = np.flatnonzero(
            np.diff(first_words, append=len(words.starts))
        )

        self.word_offsets = np.append(first_words[nonblank_indices], len(words.starts))
        self.counts = np.bincount(
            text_ids[nonblank_indices], minlength=len(words.counts)
        )
        self.offsets = lengths_to_offsets(self.counts)
        self.is_repeat = duplicate_mask(
            (text_ids * len(lines) + dense_ids(lines))[nonblank_indices]
        )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding the first occurrence of each."""
    ids = dense_ids(values)
    return np.diff(np.maximum.accumulate(ids), prepend=-1) == 0

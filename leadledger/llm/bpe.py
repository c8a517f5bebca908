"""Vectorized byte-pair encoding (BPE).

All pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the
lowest-ranked pair in every pre-token and removes fully merged pre-tokens from the active set.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from leadledger.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)
from leadledger.llm.pre_tokens import PreTokenizer, find_word_boundaries
from leadledger.sources import files

# An encoder evicts entries from its word cache once it holds more than this many words.
REMEMBERED_WORDS = 750_000
WORD_CACHE_BYTES = 32 << 20
# Each batch lookup scans the whole word cache, so batches are larger than elsewhere.
ENCODER_BATCH_BYTES = 4 << 20

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{(directory or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate and broadcast a ``tokenizers`` JSON file. Its size does not grow with the data."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    definition = files.read_file(spark, uri).decode()
    encoder_for(definition)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in this process."""
    return Encoder(definition)


class MergeTable:
    """A lookup table of ranked BPE merge rules."""

    def __init__(self, merges: np.ndarray) -> None:
        """Index ``merges``, which has one (left id, right id, merged id) row per rank."""
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merges[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules and return the resulting symbols and sequence lengths."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        output_mask = np.ones(len(symbols), bool)
        segment_ids = np.append(lengths_to_segment_ids(lengths), -1)
        # Track the symbols of unfinished sequences and the rank of the pair starting at each.
        active = np.arange(len(symbols))
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale, sizes = active, lengths[lengths > 0]
        while len(active):
            left = active[stale]
            right = active[np.minimum(stale + 1, len(active) - 1)]
            is_pair = (segment_ids[left] == segment_ids[right]) & (left != right)
            ranks[stale] = np.where(
                is_pair, self._rank(symbols[left], symbols[right]), _NO_MERGE
            )

            active_offsets = lengths_to_offsets(sizes)
            min_ranks = np.minimum.reduceat(ranks, active_offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            active_mask = np.repeat(has_merge, sizes)
            merge_indices = _select_non_overlapping_pairs(
                np.flatnonzero(active_mask & (ranks == np.repeat(min_ranks, sizes)))
            )
            merged = active[merge_indices]
            symbols[merged] = self._merged[ranks[merge_indices]]
            output_mask[active[merge_indices + 1]] = active_mask[merge_indices + 1] = (
                False
            )

            sizes = (sizes - np.diff(np.searchsorted(merge_indices, active_offsets)))[
                has_merge
            ]
            active = active[active_mask]
            ranks = ranks[active_mask]
            positions = np.searchsorted(active, merged)
            stale = np.concatenate([positions, np.maximum(positions - 1, 0)])
        return symbols[output_mask].astype(np.uint32), segment_sums(
            output_mask, offsets
        )


def _select_non_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Select every other pair, from the left, in each run of overlapping pairs (e.g. ``aaaa``)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    return pairs[(pairs - run_starts) % 2 == 0]


class Encoder:
    """Encodes text batches as token ids, matching ``tokenizers`` without adding special tokens.

    Texts are split into words at whitespace and cached, so each distinct word is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or any(model.get(option) for option in _UNSUPPORTED):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED)} are supported"
            )
        if any(not _is_standalone_token(token) for token in added_tokens):
            raise ValueError(
                "added tokens must be plain markers, such as <|endoftext|>"
            )

        vocabulary = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = [
            [vocabulary[left], vocabulary[right], vocabulary[left + right]]
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_ids = _character_ids(vocabulary, "")
        self._final_ids = _character_ids(
            vocabulary, model.get("end_of_word_suffix") or ""
        )
        self._markers = {token["content"]: token["id"] for token in added_tokens}
        self._splitter = PreTokenizer(spec)
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        word_indices, offsets = self._look_up(texts)
        return segment_sums(self._lengths[word_indices], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text in it."""
        word_indices, offsets = self._look_up(texts)
        lengths = self._lengths[word_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[word_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[offsets]

    def _forget_rare_words(self) -> None:
        """Evict all but the oldest third of the cache, since frequent words tend to appear early."""
        keep_count = len(self._words) // 3
        self._words, self._lengths = (
            self._words[:keep_count],
            self._lengths[:keep_count],
        )
        self._ids = self._ids[: self._lengths.sum()]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the per-text word offsets."""
        if len(self._words) > REMEMBERED_WORDS or self._words.nbytes > WORD_CACHE_BYTES:
            self._forget_rare_words()
        data, text_offsets = from_binary(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        num_cached = len(self._words)
        # Dictionary indices follow first appearance, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words, to_binary(data, boundaries)]
        ).dictionary_encode()
        ids, lengths = self._merge_words(encoded.dictionary[num_cached:])
        self._words = encoded.dictionary
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )
        return encoded.indices.to_numpy()[num_cached:], np.searchsorted(
            boundaries, text_offsets
        )

    def _merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning a flat array of token ids and the token count of each word."""
        pre_tokens: list[str] = []
        added_token_ids: dict[int, int] = {}
        word_offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            for piece in self._splitter.around_markers(word.decode(errors="replace")):
                if piece in self._markers:
                    added_token_ids[len(pre_tokens)] = self._markers[piece]
                    pre_tokens.append(piece[0])
                else:
                    pre_tokens += self._splitter.split(piece)
            word_offsets.append(len(pre_tokens))

        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        in_vocabulary = symbols >= 0
        ids, lengths = self._merges.apply(
            symbols[in_vocabulary], segment_sums(in_vocabulary, offsets)
        )
        return ids, segment_sums(lengths, np.array(word_offsets))


def _is_standalone_token(token: dict) -> bool:
    has_options = any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return not (has_options or " " in token["content"] or token["content"][0].isalnum())


def _character_ids(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus ``suffix``.

    Out-of-vocabulary entries are -1, as is the final entry, which serves as a sentinel.
    """
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1)
    table[list(ids)] = list(ids.values())
    return table

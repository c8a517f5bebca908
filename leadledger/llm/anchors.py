"""Select an anchor substring (minimizer) for each sliding window of a text.

Selection depends only on the window's bytes, so identical windows have identical anchors. Adjacent
windows usually share an anchor. Uses the mod-minimizers of Groot Koerkamp and Pibiri (2024).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leadledger.llm.arrays import run_offsets, mix64
from leadledger.llm.words import duplicate_mask

# Number of windows per block, sized so that the arrays fit in the CPU cache.
_STRIDE = 1 << 16
_GRAM_BYTES = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Runs of windows that share an anchor: text row index, anchor hash and window range."""

    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def recur_in_text(self) -> np.ndarray:
        """Return a mask of the anchors that occurred earlier in the same text."""
        return duplicate_mask(self.hashes + self.rows.view(np.uint64) * _MULTIPLIER)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> Anchors:
    """Find the anchor of every window contained in one text; ``offsets`` marks text boundaries.

    An anchor starts within the first ``choices`` bytes of its window. A smaller ``choices`` gives
    longer, more selective anchors, but fewer windows share each one.
    """
    anchor_size = window - choices + 1
    gram_size = min(anchor_size, _GRAM_BYTES + (anchor_size - _GRAM_BYTES) % choices)
    padded = np.concatenate([data, np.zeros(window + 8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window + 1, 0)
    mask_run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    valid_start_mask = np.repeat(np.tile([True, False], len(lengths)), mask_run_lengths)
    gram_mask = np.uint64((1 << 8 * min(gram_size, 8)) - 1)

    results = [(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))]
    for block_start in range(0, len(data), _STRIDE):
        is_valid = valid_start_mask[block_start : block_start + _STRIDE]
        grams = uint64_view[
            block_start : block_start + len(is_valid) + window - gram_size
        ]
        min_indices = _sliding_argmin(grams & gram_mask, window - gram_size + 1)
        indices = np.arange(len(is_valid), dtype=np.int32)
        min_offsets = min_indices - indices
        positions = np.where(
            is_valid, indices + min_offsets - min_offsets // choices * choices, -1
        )
        runs = run_offsets(positions)
        valid_runs = np.flatnonzero(positions[runs[:-1]] >= 0)
        hashes = _hash_substrings(
            uint64_view,
            positions[runs[valid_runs]].astype(np.int64) + block_start,
            anchor_size,
        )
        results.append(
            (hashes, runs[valid_runs] + block_start, runs[valid_runs + 1] + block_start)
        )
    hashes, starts, ends = map(np.concatenate, zip(*results, strict=True))
    return Anchors(np.searchsorted(offsets, starts, "right") - 1, hashes, starts, ends)


def _sliding_argmin(grams: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each window of ``span`` n-grams."""
    keys = (grams * _MULTIPLIER) >> 32 << 32 | np.arange(len(grams), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.int32)


def _hash_substrings(
    uint64_view: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        mask = np.uint64((1 << 8 * min(size - offset, 8)) - 1)
        hashes = mix64(hashes ^ uint64_view[starts + offset] & mask) + _MULTIPLIER
    return hashes

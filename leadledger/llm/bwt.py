"""Find duplicate windows in a byte string using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward
extension (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the window length, so
adjacent suffixes that have not been separated by then start with the same window.

The string is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

from __future__ import annotations

import numpy as np

from leadledger.llm.arrays import concat_ranges, run_offsets


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses a variant of prefix doubling that packs as many ranks as fit into each 64-bit sort key.
    """
    size = len(text)
    index_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks, sorted_depth = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        # Sorting keys with the position packed into their low bits is much faster than argsort.
        pack_index = 2 * rank_bits + index_bits <= 64
        ranks_per_key = min(
            (64 - index_bits * pack_index) // rank_bits, -(-depth // sorted_depth)
        )
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_depth)
        if pack_index:
            keys = np.sort(keys << index_bits | positions)
            order = (keys & (1 << index_bits) - 1).view(np.int64)
            keys = keys >> index_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    The queue holds the suffix array intervals of substrings of the current length. Prepending a
    byte to a substring gives a narrower interval. If no shorter substring's interval ended at the
    same position, the LCP of the suffixes on either side of that boundary is the current length.
    """
    size = len(bwt)
    # LF mapping preserves the order of equal bytes, so each run shifts by a single offset.
    runs = run_offsets(bwt)
    run_ids = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    symbols = bwt[runs[:-1]]
    by_symbol = np.argsort(symbols, kind="stable")
    shifts = np.empty(len(symbols), np.int64)
    shifts[by_symbol] = np.cumsum(np.diff(runs)[by_symbol]) - runs[1:][by_symbol]
    # For each run, find the end of the previous run and the start of the next run of the same byte.
    prev_ends = np.zeros(len(symbols), np.int64)
    next_starts = np.full(len(symbols), size)
    same_symbol = np.flatnonzero(symbols[by_symbol[1:]] == symbols[by_symbol[:-1]])
    prev_ends[by_symbol[same_symbol + 1]] = runs[by_symbol[same_symbol] + 1]
    next_starts[by_symbol[same_symbol]] = runs[by_symbol[same_symbol + 1]]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        start_runs = run_ids[starts]
        run_counts = run_ids[ends - 1] - start_runs + 1
        single_run = np.flatnonzero(run_counts == 1)
        multi_run = np.flatnonzero(run_counts > 1)
        single_run_shifts = shifts[start_runs[single_run]]

        # Extend each multi-run interval by each distinct byte, using its first and last occurrence.
        run_counts = run_counts[multi_run]
        spanned_runs = concat_ranges(start_runs[multi_run], run_counts)
        low = np.repeat(starts[multi_run], run_counts)
        high = np.repeat(ends[multi_run], run_counts)
        first_indices = np.flatnonzero(prev_ends[spanned_runs] <= low)
        last_indices = np.flatnonzero(next_starts[spanned_runs] >= high)
        first_runs = spanned_runs[first_indices]
        last_runs = spanned_runs[last_indices]
        new_starts = np.sort(
            np.maximum(runs[first_runs], low[first_indices]) + shifts[first_runs]
        )
        new_ends = np.sort(
            np.minimum(runs[last_runs + 1], high[last_indices]) + shifts[last_runs]
        )

        starts = np.concatenate([starts[single_run] + single_run_shifts, new_starts])
        ends = np.concatenate([ends[single_run] + single_run_shifts, new_ends])
        unvisited = np.flatnonzero(lcp[ends] == limit)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def min_over_equal_windows(
    text: np.ndarray, values: np.ndarray, window: int
) -> np.ndarray:
    """For each position, return the minimum value over all positions starting an equal window."""
    order = suffix_array(text, window)
    group_starts = np.flatnonzero(
        bounded_common_prefixes(text[order - 1], window) < window
    )
    min_values = np.empty_like(values)
    group_sizes = np.diff(group_starts, append=len(text))
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], group_starts), group_sizes
    )
    return min_values

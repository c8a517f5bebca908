"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from leadledger.llm.arrays import lengths_to_offsets

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A token sequence shared by a document and an item that overlaps no other tile."""

    doc_start: int
    item_start: int
    length: int


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each ``length``-token window, using a prefix sum mod 2^64."""
    window_count = max(len(tokens) - length + 1, 0)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.cumprod(np.full(len(tokens), _BASE, np.uint64)), out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:window_count]) * np.cumprod(
        np.full(window_count, _INVERSE, np.uint64)
    )


def greedy_tiles(document: np.ndarray, item: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest match between unmarked tokens, down to length ``min_match``.

    Ties are broken by the earliest start in the item, then in the document.
    """
    doc_unmarked = np.ones(len(document), bool)
    item_unmarked = np.ones(len(item), bool)
    tiles = []
    search_length = max(min_match, min(_FIRST_SEARCH_LENGTH, len(item)))
    while search_length >= min_match and item_unmarked.sum() >= min_match:
        matches = _maximal_matches(
            document, doc_unmarked, item, item_unmarked, search_length
        )
        # The remainder of a partially occluded match is shorter and is found by the next scan.
        occluded_length = 0
        for tile in sorted(
            matches, key=lambda t: (-t.length, t.item_start, t.doc_start)
        ):
            if tile.length < occluded_length:
                break
            doc_mask = doc_unmarked[tile.doc_start : tile.doc_start + tile.length]
            item_mask = item_unmarked[tile.item_start : tile.item_start + tile.length]
            if item_mask.all() and doc_mask.all():
                doc_mask[:] = item_mask[:] = False
                tiles.append(tile)
            else:
                occluded_length = tile.length
        if not occluded_length:
            search_length = (
                max(search_length // 2, min_match) if search_length > min_match else 0
            )
    return tiles


def _unmarked_windows(unmarked: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(unmarked)
    return np.flatnonzero(
        prefix_sums[length:] - prefix_sums[: max(len(prefix_sums) - length, 0)]
        == length
    )


def _maximal_matches(
    document: np.ndarray,
    doc_unmarked: np.ndarray,
    item: np.ndarray,
    item_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``search_length`` tokens that cannot be extended."""
    item_starts = _unmarked_windows(item_unmarked, search_length)
    doc_starts = _unmarked_windows(doc_unmarked, search_length)
    item_hashes = window_hashes(item, search_length)[item_starts]
    doc_hashes = window_hashes(document, search_length)[doc_starts]
    # Index windows by hash and preceding token, since a match starts only where that token differs.
    window_index = defaultdict(lambda: defaultdict(list))
    for item_start, window_hash in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        window_index[window_hash][
            (
                item[item_start - 1]
                if item_start and item_unmarked[item_start - 1]
                else None
            )
        ].append(item_start)

    hits = np.isin(doc_hashes, item_hashes)
    for doc_start, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist(), strict=True
    ):
        prev_doc_token = (
            document[doc_start - 1]
            if doc_start and doc_unmarked[doc_start - 1]
            else None
        )
        for prev_item_token, starts in window_index[window_hash].items():
            for item_start in (
                starts
                if prev_doc_token is None or prev_item_token != prev_doc_token
                else ()
            ):
                max_length = min(len(document) - doc_start, len(item) - item_start)
                doc_slice = slice(doc_start, doc_start + max_length)
                item_slice = slice(item_start, item_start + max_length)
                is_match = (
                    (document[doc_slice] == item[item_slice])
                    & doc_unmarked[doc_slice]
                    & item_unmarked[item_slice]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= search_length:
                    yield Tile(doc_start, item_start, length)

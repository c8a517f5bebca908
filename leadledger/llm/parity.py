"""Parity sketches of shingle sets.

Each shingle flips bits in its set's sketch. Shared shingles cancel out, so the distance between
two sketches is at most the size of the sets' symmetric difference. There are two sketch types:

- *Part* sketches consist of 64-bit parts, each the XOR of its shingles' hashes. If at most ``d``
  parts may differ, similar sets share one of their ``d + 1`` rarest parts (pigeonhole principle).
- *Bit* sketches consist of single bits. Their Hamming distance cheaply prunes most candidate pairs.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from leadledger.llm.words import Words

# Maximum set size for each band. Two sets are compared in the band of the smaller one.
_BAND_UPPER_BOUNDS = np.unique((1.5 ** np.arange(56)).astype(np.int64))
# Extra parts beyond the required d + 1 let a set skip its empty and high-frequency parts.
_PARTS_PER_DIFFERENCE, _SPARE_PARTS = 1.6, 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words = Words(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(pa.binary())
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    # Zero-pad each text to complete short shingles and keep them from spanning into the next text.
    padded = np.zeros(len(words.ids) + width * (len(counts) + 1), np.uint64)
    text_starts = words.offsets[:-1] + width * np.arange(len(counts))
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes = rolling_hashes * _MULTIPLIER + padded[step : step - width]

    hashes = mix64(rolling_hashes[concat_ranges(text_starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_starts = run_offsets(lengths_to_segment_ids(counts), hashes)[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


class PartSketches(NamedTuple):
    """Part sketches, one per set and size band in which the set could have a match.

    Attributes:
        sets: Index of the set that each sketch belongs to.
        differences: Maximum number of parts in which a similar set may differ, per sketch.
        sizes: Number of parts in each sketch.
        keys: Hash of each part's band, position and bits.
    """

    sets: np.ndarray
    differences: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray, percent: int) -> PartSketches:
        """Build sketches from the output of ``shingle_sets``. Empty sets get no sketch."""
        set_sizes = np.diff(offsets)
        min_bands = np.searchsorted(_BAND_UPPER_BOUNDS, -(-set_sizes * percent // 100))
        band_counts = (
            np.searchsorted(_BAND_UPPER_BOUNDS, set_sizes) - min_bands + 1
        ) * (set_sizes > 0)
        set_ids = lengths_to_segment_ids(band_counts)
        bands = concat_ranges(min_bands, band_counts)
        counts = set_sizes[set_ids]
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        differences = np.minimum(counts, upper_bounds) * (100 - percent) // percent
        max_band_differences = upper_bounds * (100 - percent) // percent
        sizes = (max_band_differences * _PARTS_PER_DIFFERENCE).astype(
            int
        ) + _SPARE_PARTS

        shingles = hashes[concat_ranges(offsets[set_ids], counts)]
        parts = (shingles >> 32).view(np.int64) * np.repeat(sizes, counts) >> 32
        parts += np.repeat(lengths_to_offsets(sizes)[:-1], counts)
        # Each set's hashes are sorted, so hashes in the same part are contiguous.
        part_starts = run_offsets(parts)[:-1]
        keys = mix64(concat_ranges(bands << 40, sizes).view(np.uint64))
        keys[parts[part_starts]] ^= np.bitwise_xor.reduceat(shingles, part_starts)
        return cls(set_ids, differences, sizes, mix64(keys))

    def rarest_shared_parts(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared parts among each sketch's ``d + 1`` rarest, with their sketch indices.

        Ties are broken by position, so all sketches in a band rank equal parts consistently.
        """
        num_needed = (
            self.differences
            + 1
            - segment_sums(counts == 1, lengths_to_offsets(self.sizes))
        )
        parts = np.flatnonzero(np.repeat(num_needed > 0, self.sizes) & (counts > 1))
        sketch_ids = np.searchsorted(lengths_to_offsets(self.sizes), parts, "right") - 1
        parts = parts[np.lexsort((counts[parts], sketch_ids))]
        is_selected = (
            concat_ranges(0, np.diff(run_offsets(sketch_ids))) < num_needed[sketch_ids]
        )
        return parts[is_selected], sketch_ids[is_selected]


def spanning_links(
    sets: list[np.ndarray],
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    percent: int,
) -> set[tuple[int, int]]:
    """Merge similar probes and targets into components and return the spanning edges.

    Each edge maps a label to the smallest label in its component, omitting self-loops. Sets that
    share a label or have already been merged in this call are not compared.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    num_bits = max(64, 2 << int(sizes.max()).bit_length())
    sketches = np.stack([_bit_sketch(shingles, num_bits) for shingles in sets])
    original_labels = labels
    labels = labels.copy()
    is_target = is_target.copy()
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (labels != labels[probe]))
        if not len(candidates):
            continue
        distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        max_distances = (
            (sizes[candidates] + sizes[probe]) * (100 - percent) // (100 + percent)
        )
        for candidate in candidates[distances <= max_distances]:
            if labels[candidate] != labels[probe] and _meets_jaccard_threshold(
                sets[probe], sets[candidate], percent
            ):
                low, high = sorted((labels[probe], labels[candidate]))
                labels[labels == high] = low
    is_relabelled = labels != original_labels
    return set(
        zip(
            original_labels[is_relabelled].tolist(),
            labels[is_relabelled].tolist(),
            strict=True,
        )
    )


def _bit_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits((flip_counts & 1).astype(bool)).view(np.uint64)


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )

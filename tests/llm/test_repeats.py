"""Test suffix-array deduplication against a brute-force index of all byte windows."""

from __future__ import annotations

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.anchors import find_anchors
from leadledger.llm.bwt import bounded_common_prefixes, suffix_array
from leadledger.llm.repeats import remove_repeats
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_remove_repeats(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 20)
)
def test_interval_expansion_computes_bounded_lcp_array(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffix_starts = suffix_array(text, limit)
    windows = [
        bytes(symbols * (limit + 1))[start : start + limit] for start in suffix_starts
    ]
    assert windows == sorted(windows)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(windows, windows[1:]))]
    assert bounded_common_prefixes(text[suffix_starts - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("window", "choices"), [(50, 15), (50, 4), (50, 1), (3, 1), (200, 17)]
)
def test_equal_windows_have_equal_anchors(window, choices):
    text = (generate_text(Random(0), 12_000, vocabulary=2) + "ab" * 500).encode() * 2
    anchors = find_anchors(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), window, choices
    )
    anchor_hashes = np.repeat(anchors.hashes, anchors.ends - anchors.starts).tolist()
    assert len(anchor_hashes) == len(text) - window + 1
    seen = {}
    assert all(
        seen.setdefault(text[i : i + window], a) == a
        for i, a in enumerate(anchor_hashes)
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 65_535), (50, 300), (7, 65_535)]
)
def test_removal_matches_brute_force(spark, window, shard_bytes):
    rng = Random(window)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 6)) for _ in range(60)
    ]
    footer = generate_text(rng, 20)
    texts += [
        generate_text(rng, 4, 9) + footer + generate_text(rng, 3, 9) for _ in range(150)
    ]
    texts += ["ab" * rng.randint(20, 90) for _ in range(10)] + ["q" * 49, "r" * 50] * 2
    texts += (
        [generate_text(rng, 30_000)] * 2
        + [generate_text(rng, 30) * 3]
        + EDGE_CASE_TEXTS * 2
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*rows[:70:5], (None, texts[0]), (None, "z" * 60), (2**63 - 1, "z" * 70)]
    rows += [(700, "y" * 60), (700, "y" * 61 + texts[1])]
    result_df = remove_repeats(documents(spark, rows), window, shard_bytes=shard_bytes)
    assert collect_sorted(result_df) == sort_rows(
        brute_force_remove_repeats(rows, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []

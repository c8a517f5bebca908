"""Test the parity-sketch similarity join against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from leadledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_clusters(rows, similarity):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets, labels = [build_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, labels):
        ids = (
            row[0]
            for row, label in zip(rows, labels)
            if label == cluster and row[0] is not None
        )
        yield doc_id, len(shingles), min(ids, default=None)


def build_edge_case_corpus():
    rng = Random(5)
    texts = [
        generate_text(rng, rng.choice([1, 4, 6, 9, 15, 40, 120, 400]))
        for _ in range(80)
    ]
    # Pairs near the threshold, a large loose cluster, and a transitive chain with dissimilar ends.
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 150))
        for text in texts
    ]
    template = generate_text(rng, 120)
    texts += [apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(150)]
    texts += [f"{template} {generate_text(rng, 25)}" for _ in range(20)]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 200, 5)]
    # Pairs at and just below 80% Jaccard similarity, spanning several size band boundaries.
    for size in range(1, 24):
        words = generate_text(rng, 5 * size + 5, vocabulary=10**6).split()
        texts += [
            " ".join(words[: 4 * size + 4]),
            " ".join(words[: 5 * size + 4 + size % 2]),
        ]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        "A B\tC  D\nE",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    return [
        *rows,
        *rows[:20],
        (None, texts[7]),
        (None, "no id"),
        (2000, texts[9]),
        (2000, "other"),
    ]


@pytest.mark.parametrize(
    ("similarity", "slice_texts"),
    [(SimilarityConfig(), 6), (SimilarityConfig(2, 55), 128)],
)
def test_clusters_match_brute_force(spark, similarity, slice_texts):
    rows = build_edge_case_corpus()
    result_df = group_near_duplicates(
        documents(spark, rows), similarity, slice_texts=slice_texts
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force_clusters(rows, similarity)
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(Random(1), 100)
    other_text = generate_text(Random(2), 100)
    rows = [
        (3, text + " end"),
        (3, text + " end"),
        (4, text),
        (None, text),
        (5, other_text),
    ]
    rows += [(6, None), (6, None), (7, ""), (None, "no id"), (None, "no id")]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (3,),
        (5,),
        (6,),
        (6,),
        (7,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []

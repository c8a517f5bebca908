"""Test greedy string tiling against a reference and detection of injected benchmark items."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.decontamination import drop_contaminated, find_contamination
from leadledger.llm.tiling import greedy_tiles
from tests.building import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TOKENS = st.lists(st.integers(1, 3), max_size=45)
BENCHMARK_ITEM = [f"wörd{number}" for number in range(40)]


def reference_greedy_tiling(document, item, min_match):
    document, item = [*document, "end of document"], [*item, "end of item"]
    while True:
        longest_match = (0, 0, 0)
        for item_start, doc_start in product(range(len(item)), range(len(document))):
            length = next(
                n
                for n in range(len(item))
                if document[doc_start + n] != item[item_start + n]
            )
            longest_match = (
                (doc_start, item_start, length)
                if length > longest_match[2]
                else longest_match
            )
        doc_start, item_start, length = longest_match
        if length < min_match:
            return
        (
            document[doc_start : doc_start + length],
            item[item_start : item_start + length],
        ) = ("d" * length, "i" * length)
        yield longest_match


@settings(deadline=None, database=None, max_examples=200)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_running_karp_rabin_matches_reference_tiling(document, item, min_match):
    actual = greedy_tiles(
        np.array(document, np.uint64), np.array(item, np.uint64), min_match
    )
    assert actual == list(reference_greedy_tiling(document, item, min_match))


def benchmark(spark, *texts):
    rows = list(enumerate(texts))
    return create_df(spark, "item_id long, text string", rows + rows[:1])


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_detects_verbatim_reordered_and_edited_items(spark, block_bytes):
    def embed_in_filler(*passages):
        return generate_text(Random(1), 30).join(
            ["", *(" ".join(words) + " " for words in passages), ""]
        )

    texts = [
        embed_in_filler(BENCHMARK_ITEM),
        ",\n".join(BENCHMARK_ITEM).upper(),
        embed_in_filler(
            *(BENCHMARK_ITEM[start : start + 4] for start in range(36, -1, -4))
        ),
        embed_in_filler(
            ["x" if n % 10 == 0 else word for n, word in enumerate(BENCHMARK_ITEM)]
        ),
        embed_in_filler(BENCHMARK_ITEM[:20]),
        generate_text(Random(2), 30_000) + "one short test item here",
        embed_in_filler(*[BENCHMARK_ITEM[:19]] * 3),
        embed_in_filler(BENCHMARK_ITEM[::-1]),
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    benchmark_df = benchmark(
        spark,
        " ".join(BENCHMARK_ITEM),
        "One short test item here.",
        "too short",
        "",
        None,
    )
    results = find_contamination(
        documents_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    coverage_by_id = {row.doc_id: row.coverage for row in results if row.contaminated}
    assert coverage_by_id == {0: 1, 1: 1, 2: 1, 3: 0.9, 4: 0.5, 5: 1, None: 1}
    assert len(results) == len(texts) + 2
    assert [row.leaks for row in results if row.doc_id == 0] == [
        [(0, 1, [(30, 0, 40)])]
    ] * 2

    clean_df = drop_contaminated(documents_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.dtypes == documents_df.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == list(enumerate(texts))[6:]


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, "a b c d")).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a b c d")]), benchmark(spark)).count()
        == 1
    )

"""Test token counts and sequence packing against the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadledger.llm import bpe
from leadledger.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place,
)
from leadledger.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from leadledger.llm.token_counts import count_tokens
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [*" \n\t\r.,'!<1aeΣİſ²", "  ", "'s", "the", "aaaaa", "😀"]
TEXT_FRAGMENTS += map(chr, [0x1C, 0x85, 0xA0, 0x301, 0x1100, 0x1161, 0x11A8, 0x3000])
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def both(name):
    tokenizer_json = Path(bpe.tokenizer_path(name)).read_text("utf-8")
    return bpe.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(name, text):
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_vectorized_bpe_matches_reference_tokenizer(name, texts):
    ids, offsets = both(name)[0].encode(pa.array([text.encode() for text in texts]))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(name, text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    for seed in range(5):
        text = generate_text(Random(seed), 200, vocabulary=100)
        ids, _ = both(PACKING_TOKENIZER)[0].encode(pa.array([text.encode()]))
        assert ids.tolist() == reference_token_ids(PACKING_TOKENIZER, text)


def test_rejects_pre_tokenizer_that_does_not_split_on_whitespace():
    spec = json.loads(both(PACKING_TOKENIZER)[1].to_str())
    spec["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="must split at white space"):
        bpe.Encoder(json.dumps(spec))


def test_counts_tokens_in_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 30_000),
        "a" * 20_001,
        "x<|endoftext|> y",
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "x")]
    counts_df = count_tokens(
        documents(spark, rows), bpe.tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted(counts_df) == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in rows
    )


def test_packing_respects_limits_and_round_trips_examples(spark):
    rng = Random(7)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=60)
    texts = [
        generate_text(rng, rng.randint(0, 40)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts.append(generate_text(rng, 5000))
    rows = [(doc_id, rng.choice(texts[:-1]), text) for doc_id, text in enumerate(texts)]
    examples_df = create_df(
        spark, "doc_id long, prompt string, text string", rows
    ).repartition(2)
    path = bpe.tokenizer_path(PACKING_TOKENIZER)
    segments_df = pack_examples(
        examples_df, path, limits, prompt_column="prompt", end_id=7
    )

    chunks_by_doc = defaultdict(dict)
    loss_token_counts = defaultdict(int)
    for sequence in assemble_sequences(segments_df, limits, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        assert (
            len(sequence.segments) <= 4
            and sum(s.loss_tokens for s in sequence.segments) <= 60
        )
        for segment in sequence.segments:
            assert segment.offset == offset
            chunks_by_doc[segment.doc_id][segment.start] = ids[
                offset : offset + segment.length
            ]
            loss_token_counts[segment.doc_id] += segment.loss_tokens
            offset += segment.length
        assert (
            ids[offset:] == [9] * (0 if offset.bit_count() == 1 else 96 - offset)
            and offset <= 96
        )
    for doc_id, prompt, text in rows:
        completion_ids = [*reference_token_ids(PACKING_TOKENIZER, text), 7]
        reassembled_ids = [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ]
        assert (reassembled_ids, loss_token_counts[doc_id]) == (
            reference_token_ids(PACKING_TOKENIZER, prompt) + completion_ids,
            len(completion_ids),
        )


def test_dot_product_heuristic_pairs_complementary_segments():
    lengths = np.array([5, 5, 5, 5])
    loss_token_counts = np.array([1, 1, 5, 5])
    sequence_ids, _ = place(
        lengths, loss_token_counts, SequenceLimits(tokens=10, segments=8, loss_tokens=6)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]


def test_packs_null_and_duplicate_rows(spark):
    input_df = documents(spark, [(1, "x"), (1, "x"), (None, None)])
    segments_df = pack_examples(
        input_df, bpe.tokenizer_path(PACKING_TOKENIZER), pool_tokens=1
    )
    assert collect_sorted(segments_df, "doc_id", "length") == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    path = bpe.tokenizer_path(PACKING_TOKENIZER)
    assert count_tokens(documents(spark, []), path).collect() == []
    assert pack_examples(documents(spark, []), path).collect() == []

"""Integration tests for the queries and the corpus pipeline on the supplied tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadledger.llm import definitions, queries
from tests.building import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_tokens import reference_token_ids


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        return sorted(conn.sql(sql).fetchall())


@pytest.fixture(scope="module")
def texts(tables):
    return read_column_by_id(tables, "documents", "text")


def test_repeated_passages(spark, tables, texts):
    assert collect_sorted(queries.repeated_passages(spark, tables)) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            texts.items(), 50
        )
    )


def test_near_duplicate_groups(spark, tables):
    expected = run_reference_sql(definitions.NEAR_DUPLICATE_GROUPS_SQL, tables)
    assert collect_sorted(queries.near_duplicate_groups(spark, tables)) == expected


def test_quality_verdicts(spark, tables):
    verdicts = queries.quality_verdicts(spark, tables).collect()
    assert sorted(row[:7] for row in verdicts) == run_reference_sql(
        definitions.QUALITY_STATISTICS_SQL, tables
    )
    labels = read_column_by_id(tables, "labels", "quality")
    eval_rows = [
        row for row in verdicts if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_quality_scores_on_held_out_labels(spark, tables):
    scores = queries.quality_scores(spark, tables).collect()
    labels = read_column_by_id(tables, "labels", "quality")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_benchmark_contamination(spark, tables, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(item)
        for item in read_column_by_id(tables, "benchmark", "text").values()
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    }
    detected_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, tables).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= detected_ids
        and len(detected_ids) < 1.3 * len(exact_match_ids)
    )


def test_token_counts_and_packed_pieces(spark, tables, texts):
    for row in queries.document_token_counts(spark, tables).collect():
        assert row.n_tokens == len(
            reference_token_ids(queries.COUNTING_TOKENIZER, texts[row.doc_id])
        )
        assert row.over_limit == (row.n_tokens > 2048)

    token_ids = {
        doc_id: [*reference_token_ids(queries.PACKING_TOKENIZER, text), 0]
        for doc_id, text in texts.items()
    }
    seq_lengths = Counter()
    for row in sorted(
        queries.packed_pieces(spark, tables).collect(), key=lambda row: row.offset
    ):
        segment = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.offset) == (
            zlib.crc32(segment),
            seq_lengths[row.sequence_id],
        )
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) == 1024
    assert (
        seq_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len(seq_lengths)
    )


def test_secret_findings(spark, tables, texts):
    findings = queries.secret_findings(spark, tables).collect()
    assert any(row.n_assign for row in findings)
    for row in findings:
        assert row.n_hex == len(re.findall("[0-9a-f]{16,}", texts[row.doc_id]))
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_applies_every_stage(spark, tmp_path, empty):
    rng = Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(40)]
    item = generate_text(rng, 30)
    # The password is a dummy test value.
    secret_template = generate_text(rng, 200) + "password: {}"
    rejected_texts = [
        clean_texts[0],
        clean_texts[1] + " more",
        generate_text(rng, 150) + item,
        clean_texts[2].replace(" ", " | "),
    ]
    texts = [
        *clean_texts,
        secret_template.format("x" * 20),
        *rejected_texts,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, "web", 0, "extra") for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    documents_df = create_df(spark, schema, [] if empty else rows + rows[:3])
    benchmark_df = create_df(spark, "item_id long, text string", [(1, item)])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    expected_texts = (
        []
        if empty
        else [*clean_texts, secret_template.replace("password: {}", "[REDACTED]")]
    )
    assert collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    ) == [
        (
            doc_id,
            np.array(
                [*reference_token_ids(queries.PACKING_TOKENIZER, text), 0], "<u4"
            ).tobytes(),
        )
        for doc_id, text in enumerate(expected_texts)
    ]

"""Test robust distances against NumPy, and filtering of synthetic low-quality documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadledger.llm.quality_rules import drop_rejected, evaluate_quality, measure
from leadledger.llm.robust import chi_square_quantile, with_robust_distance
from tests.building import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_text_statistics_match_hand_computed_values():
    texts = [
        "a b c x a b c",
        "é|é\n\n \né|é\né|é \n \n<#>",
        "a a a a",
        "",
        "a b",
        "c a b c",
    ]
    stats = measure(pa.array([text.encode() for text in texts]))
    assert {name: values.tolist() for name, values in stats.items()} == {
        "n_words": [7, 4, 4, 0, 2, 4],
        "word_chars": [7, 12, 4, 0, 2, 4],
        "n_symbols": [0, 6, 0, 0, 0, 0],
        "n_dup_lines": [0, 1, 0, 0, 0, 0],
        "n_repeat_words": [6, 0, 4, 0, 0, 0],
        "n_lines": [1, 4, 1, 0, 1, 1],
    }


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_distance_resists_masking_with_20_percent_outliers(spark):
    rng = np.random.default_rng(10)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1600)
    # The outliers are within each feature's range; only their correlation is anomalous.
    points = np.vstack([inliers, rng.normal([1.5, -1.5], 0.3, (400, 2))])
    rows = [
        (group, n, x + shift, y)
        for group, shift in (("a", 0), ("b", 50))
        for n, (x, y) in enumerate(points.tolist())
    ]
    input_df = create_df(
        spark,
        "peers string, n int, x double, y double",
        [*rows, ("alone", 0, 1.0, 2.0)],
    )
    result_pdf = (
        with_robust_distance(input_df, "peers", {"x": 1e-3, "y": 1e-3})
        .toPandas()
        .sort_values("n")
    )

    expected_distances = np.einsum(
        "ij,jk,ik->i", inliers, np.linalg.inv(covariance), inliers
    )
    for group in "ab":
        distances = result_pdf.distance[result_pdf.peers == group].to_numpy()
        assert np.corrcoef(distances[:1600], expected_distances)[0, 1] > 0.99
        assert np.mean(distances[1600:] > chi_square_quantile(0.999, 2)) > 0.99
    assert result_pdf.distance[result_pdf.peers == "alone"].tolist() == [0]


def test_drops_low_quality_documents_unless_typical_for_source(spark):
    rng = Random(3)

    def generate_tabular_text():
        return " | ".join(generate_text(rng, 100).split())

    clean_texts = [generate_text(rng, rng.randint(60, 400)) for _ in range(60)] + [
        generate_text(rng, 30_000)
    ]
    low_quality_texts = [
        generate_tabular_text(),
        generate_text(rng, 49),
        "buy it now " * 40,
        *EDGE_CASE_TEXTS,
    ]
    tabular_rows = [(1000 + n, generate_tabular_text()) for n in range(40)]
    expected_rows = [
        *enumerate(clean_texts),
        (0, clean_texts[0]),
        (None, clean_texts[1]),
        *tabular_rows,
    ]
    input_df = documents(
        spark,
        [*expected_rows, *enumerate(low_quality_texts), (None, low_quality_texts[0])],
    ).withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.when(F.col("doc_id") >= 1000, "tables"),
        }
    )
    filtered_df = drop_rejected(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text") == collect_sorted(
        documents(spark, expected_rows), "doc_id", "text"
    )
    assert evaluate_quality(input_df.limit(0)).collect() == []


def test_same_document_is_evaluated_separately_per_source(spark):
    rng = Random(4)
    tabular_rows = [
        (n, " | ".join(generate_text(rng, 100).split()), "tables", None)
        for n in range(40)
    ]
    prose_rows = [(100 + n, generate_text(rng, 100), None, "tables") for n in range(40)]
    outlier_row = (*tabular_rows[0][:2], None, "tables")
    schema = "doc_id long, text string, source string, lang string"
    filtered_df = drop_rejected(
        create_df(spark, schema, [*tabular_rows, *prose_rows, outlier_row, outlier_row])
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        create_df(spark, schema, tabular_rows + prose_rows)
    )

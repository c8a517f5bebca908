"""Tests for ML models: holdout accuracy, target leakage, persistence and edge-case input."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadledger.codes import PENDING
from leadledger.definitions import expand_references
from leadledger.plans.models.outcomes import (
    cancellation_risk_model,
    lead_conversion_model,
)
from leadledger.plans.models.premiums import premium_estimate_model
from leadledger.plans.models.segments import member_segments
from leadledger.sources.tables import Tables
from tests.brokerage import BrokerageBuilder
from tests.building import write_tables
from tests.comparing import assert_matches_sql, connect, collect_sorted
from tests.odd_tables import generate_edge_case_tables

# Reference SQL for the rows each model scores and their expected labels.
SCORED_ROWS = {
    lead_conversion_model: """
        SELECT counsel_id, CASE WHEN signed OR counsel_status = 'JOIN_CANCELLED' THEN 1
                                WHEN counsel_status = 'CLOSED' THEN 0 END AS label
        FROM ${counsel_facts} WHERE live AND created_at >= '2025-01-01'""",
    cancellation_risk_model: """
        SELECT counsel_id, if(signed, 0, 1) AS label FROM ${counsel_facts}
        WHERE live AND created_at >= '2024-07-01'
          AND (signed OR counsel_status = 'JOIN_CANCELLED')""",
    premium_estimate_model: """
        SELECT counsel_vehicle_id, premium FROM ${vehicle_facts}
        WHERE live AND vehicle_live AND created_at >= '2025-01-01'""",
}


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=5)
    )


def read_model_metrics(spark, model_dir):
    return dict(collect_sorted(spark.read.parquet(f"{model_dir}/quality")))


def collect_predictions(scored_df):
    return {row[0]: row[2] for row in scored_df.collect()}


@pytest.mark.parametrize(
    ("model", "name"),
    [
        (lead_conversion_model, "lead_conversion"),
        (cancellation_risk_model, "cancellation_risk"),
    ],
)
def test_classifier_auc_and_calibration_on_holdout(
    spark, supplied, tmp_path, model, name
):
    scored_pdf = (
        model(spark, str(supplied / "sf0.1"), out_dir=str(tmp_path)).toPandas().dropna()
    )
    is_positive = scored_pdf.label == 1
    positive_ranks = scored_pdf.score.rank()[is_positive]
    auc = (positive_ranks.mean() - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert auc >= 0.70
    assert scored_pdf.score.mean() == pytest.approx(is_positive.mean(), abs=0.03)
    assert read_model_metrics(spark, tmp_path / name)[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_premium_model_outperforms_median_baseline(spark, supplied, tmp_path):
    source = str(supplied / "sf0.1")
    scored_df = premium_estimate_model(spark, source, out_dir=str(tmp_path))
    labeled_pdf = scored_df.where("premium > 0").toPandas()
    sql = """SELECT median(premium) FROM ${vehicle_facts}
             WHERE live AND vehicle_live AND premium > 0 AND created_at < '2025-01-01'"""
    with connect(source) as conn:
        [(median,)] = conn.sql(expand_references(sql)).fetchall()
    mae = (labeled_pdf.premium - labeled_pdf.predicted_premium).abs().mean()
    assert mae <= 0.6 * (labeled_pdf.premium - median).abs().mean()
    metrics = read_model_metrics(spark, tmp_path / "premium_estimate")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


@pytest.mark.parametrize("model", SCORED_ROWS)
def test_no_target_leakage_and_saved_model_is_reused(spark, odd, tmp_path, model):
    scored_df = model(spark, odd, out_dir=str(tmp_path))
    assert assert_matches_sql(
        scored_df.select(scored_df.columns[:2]),
        expand_references(SCORED_ROWS[model]),
        odd,
    )
    expected = collect_predictions(scored_df)
    upper_bound = 1 if "score" in scored_df.columns else np.inf
    assert all(0 < value < upper_bound for value in expected.values())

    tables = Tables.from_folder(spark, odd)
    counsels_df = tables["counsel_application"]
    vehicles_df = tables["counsel_vehicle"]
    is_recent = F.year("created_at") >= 2025
    recent_ids = [row.counsel_id for row in counsels_df.where(is_recent).collect()]
    altered_status = F.when(
        is_recent & (F.col("counsel_status") == PENDING), "JOIN_CANCELLED"
    )
    altered_amount = F.when(F.col("counsel_id").isin(recent_ids), 9_999_999)
    altered_tables = tables.replacing(
        counsel_application=counsels_df.withColumn(
            "counsel_status", F.coalesce(altered_status, "counsel_status")
        ),
        counsel_vehicle=vehicles_df.withColumn(
            "contract_amount", F.coalesce(altered_amount, "contract_amount")
        ),
    )
    assert collect_predictions(model(spark, altered_tables)) == pytest.approx(
        expected, rel=1e-9
    )

    holdout_tables = tables.replacing(counsel_application=counsels_df.where(is_recent))
    reloaded_predictions = collect_predictions(
        model(spark, holdout_tables, out_dir=str(tmp_path))
    )
    assert reloaded_predictions and reloaded_predictions.items() <= expected.items()
    fallback_predictions = collect_predictions(
        model(spark, holdout_tables, retrain=True, out_dir=str(tmp_path))
    )
    assert (
        len(set(fallback_predictions.values())) == 1
        and min(fallback_predictions.values()) > 0
    )


def test_segments_explain_most_feature_variance(spark, supplied, tmp_path):
    source = str(supplied / "sf0.01")
    segmented_df = member_segments(
        spark, source, run_day=date(2026, 1, 1), out_dir=str(tmp_path)
    )
    sql = """SELECT member_id, deal_count, total_premium,
                    greatest(DATE '2026-01-01' - last_deal_at::DATE, 0)::INT AS idle_days
             FROM ${member_results} WHERE last_deal_at IS NOT NULL"""
    assert_matches_sql(segmented_df.drop("segment"), expand_references(sql), source)

    members_pdf = segmented_df.toPandas()
    columns = [
        members_pdf.idle_days,
        np.log(members_pdf.deal_count),
        np.log1p(members_pdf.total_premium),
    ]
    features = pd.concat(columns, axis=1)
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(members_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()

    profiles_df = spark.read.parquet(f"{tmp_path}/member_segment_profiles")
    profile_rows = collect_sorted(
        profiles_df, "segment", "member_count", "mean_log_premium"
    )
    segments, sizes, premiums = zip(*profile_rows, strict=True)
    assert segments == (0, 1, 2, 3, 4)
    assert list(sizes) == list(members_pdf.groupby("segment").size())
    assert list(premiums) == sorted(premiums)


@pytest.mark.parametrize("premiums", [[], [100], [100, 100, 100], [-5, 0, 900, 900]])
def test_segmentation_handles_few_or_identical_members(spark, tmp_path, premiums):
    builder = BrokerageBuilder()
    for member_id, premium in enumerate(premiums, start=1):
        builder.member(member_id)
        builder.counsel(
            member_id, member_id, PENDING, [(PENDING, "05-01")], [("DB", premium)]
        )
    segmented_df = member_segments(
        spark, write_tables(tmp_path, **builder.tables), run_day=date(2026, 1, 1)
    )
    actual = collect_sorted(segmented_df, "total_premium", "segment")
    assert actual == [(premium, int(premium == 900)) for premium in premiums]

"""Lead conversion and cancellation risk models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.functions.basics import is_live, lookup, coalesce_zero
from leadledger.functions.times import timestamp_ntz_literal
from leadledger.operators.frames import join_many_to_one
from leadledger.plans.models.fitting import (
    INTAKE_FEATURES,
    ModelArtifactStore,
    evaluate_classifier,
    fit_classifier,
    sigmoid,
    with_categorical_features,
    with_log_odds,
)
from leadledger.sources.tables import Source, open_tables

LEAD_FEATURES = (*INTAKE_FEATURES, "business_type", "business_sub_type")
CONTRACT_FEATURES = (
    *INTAKE_FEATURES,
    "join_insurer_code",
    "is_self_family_contract",
    "gift_quantity",
)

CONVERSION_LABELS = {
    codes.PENDING: 1,
    codes.COMPLETED: 1,
    codes.CANCELLED: 1,
    codes.LOST: 0,
}
CANCELLATION_LABELS = {codes.PENDING: 0, codes.COMPLETED: 0, codes.CANCELLED: 1}

# Prior standard deviation, in log-odds, of member effects not explained by the features.
MEMBER_PRIOR_SCALE = 0.5


def _estimate_member_effects(train_df: DataFrame) -> DataFrame:
    """Estimate each member's log-odds offset from the base model's residuals.

    The effect is shrunk toward zero, so a large effect requires many leads.
    """
    probability = sigmoid(F.col("log_odds"))
    residual_sum = F.sum(F.col("label") - probability)
    posterior_precision = (
        F.sum(probability * (1 - probability)) + 1 / MEMBER_PRIOR_SCALE**2
    )
    return train_df.groupBy("user_id").agg(
        (residual_sum / posterior_precision).alias("member_effect")
    )


def lead_conversion_model(
    spark: SparkSession,
    source: Source,
    *,
    score_from: datetime = datetime(2025, 1, 1),
    retrain: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict conversion probability for non-deleted leads created on or after ``score_from``.

    Trains on earlier leads with known outcomes, using only intake features and the member's
    conversion history. Reuses a model saved in ``out_dir`` unless ``retrain`` is set.
    """
    tables = open_tables(spark, source)
    members = tables["users"].select(
        F.col("id").alias("user_id"), "business_type", "business_sub_type"
    )
    counsels = tables["counsel_application"].filter(is_live())
    leads = join_many_to_one(counsels, members, "user_id", "left")
    leads = with_categorical_features(leads, LEAD_FEATURES).withColumn(
        "label", lookup("counsel_status", CONVERSION_LABELS)
    )
    in_scoring_period = F.col("created_at") >= timestamp_ntz_literal(score_from)

    store = ModelArtifactStore(spark, out_dir, "lead_conversion")
    if retrain or not store.fitted.exists():
        train_df = leads.filter(~in_scoring_period & F.col("label").isNotNull())
        model = fit_classifier(train_df, LEAD_FEATURES)
        store.save(
            model,
            member_effects=_estimate_member_effects(with_log_odds(model, train_df)),
        )
    else:
        model = store.load()

    predictions = with_log_odds(model, leads.filter(in_scoring_period))
    predictions = join_many_to_one(
        predictions, store.lookup("member_effects"), "user_id", "left"
    )
    score = sigmoid(F.col("log_odds") + coalesce_zero("member_effect"))
    scores = store.publish_scores(
        predictions.select("counsel_id", "label", score.alias("score"))
    )
    store.report(evaluate_classifier(scores))
    return scores


def cancellation_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    score_from: datetime = datetime(2024, 7, 1),
    retrain: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict cancellation risk for non-deleted signed counsels created on or after ``score_from``.

    Trains on earlier signed counsels, using only features available at signing. Reuses a model
    saved in ``out_dir`` unless ``retrain`` is set.
    """
    counsels = open_tables(spark, source)["counsel_application"].filter(is_live())
    signed_counsels = with_categorical_features(
        counsels.filter(F.col("counsel_status").isin(*CANCELLATION_LABELS)),
        CONTRACT_FEATURES,
    )
    signed_counsels = signed_counsels.withColumn(
        "label", lookup("counsel_status", CANCELLATION_LABELS)
    )
    in_scoring_period = F.col("created_at") >= timestamp_ntz_literal(score_from)

    store = ModelArtifactStore(spark, out_dir, "cancellation_risk")
    if retrain or not store.fitted.exists():
        model = fit_classifier(
            signed_counsels.filter(~in_scoring_period), CONTRACT_FEATURES
        )
        store.save(model)
    else:
        model = store.load()

    predictions = with_log_odds(model, signed_counsels.filter(in_scoring_period))
    score = sigmoid(F.col("log_odds"))
    scores = store.publish_scores(
        predictions.select("counsel_id", "label", score.alias("score"))
    )
    store.report(evaluate_classifier(scores))
    return scores

"""Premium estimation from counsel and vehicle features."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import is_live
from leadledger.functions.times import timestamp_ntz_literal
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.frames import create_literal_df
from leadledger.plans.models.fitting import (
    INTAKE_FEATURES,
    MAX_ITERATIONS,
    L2_REG_PARAM,
    ModelArtifactStore,
    fit,
    with_categorical_features,
)
from leadledger.sources.tables import Source, open_tables

VEHICLE_FEATURES = (*INTAKE_FEATURES, "registration_type", "exist_insurer_code")

# Default estimate (KRW) for an empty training set, weighted so that any real premium dominates.
FALLBACK_PREMIUM = 1_000_000
FALLBACK_WEIGHT = 0.001


def _fit_log_premium(train_df: DataFrame) -> PipelineModel:
    """Regress on log premium, which models multiplicative effects and targets the median."""
    prior = [(math.log(FALLBACK_PREMIUM), FALLBACK_WEIGHT)]
    weighted_df = (
        train_df.groupBy(*VEHICLE_FEATURES)
        .agg(F.avg(F.log("premium")).alias("label"), F.count("*").alias("count"))
        .unionByName(
            create_literal_df(train_df.sparkSession, ["label", "count"], prior),
            allowMissingColumns=True,
        )
    )
    estimator = LinearRegression(
        weightCol="count", regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS
    )
    return fit(weighted_df, VEHICLE_FEATURES, estimator)


def premium_estimate_model(
    spark: SparkSession,
    source: Source,
    *,
    score_from: datetime = datetime(2025, 1, 1),
    retrain: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict vehicle premiums for counsels created on or after ``score_from``.

    The model is trained on positive premiums from earlier counsels. Soft-deleted counsels and
    vehicles are excluded. A model saved in ``out_dir`` is reused unless ``retrain`` is set.
    """
    tables = open_tables(spark, source)
    counsels = tables["counsel_application"].filter(is_live())
    vehicles = with_categorical_features(
        with_active_vehicles(counsels, tables["counsel_vehicle"]), VEHICLE_FEATURES
    )
    in_scoring_period = F.col("created_at") >= timestamp_ntz_literal(score_from)
    has_premium = F.col("premium") > 0

    artifact_store = ModelArtifactStore(spark, out_dir, "premium_estimate")
    if retrain or not artifact_store.fitted.exists():
        model = _fit_log_premium(vehicles.filter(~in_scoring_period & has_premium))
        artifact_store.save(model)
    else:
        model = artifact_store.load()

    predictions = model.transform(vehicles.filter(in_scoring_period)).select(
        "counsel_vehicle_id", "premium", F.exp("prediction").alias("predicted_premium")
    )
    published_predictions = artifact_store.publish_scores(predictions)
    metrics = published_predictions.filter(has_premium).agg(
        F.count("*").alias("priced_rows"),
        F.avg(F.abs(F.col("premium") - F.col("predicted_premium"))).alias(
            "mean_absolute_error"
        ),
    )
    artifact_store.report(metrics.first().asDict())
    return published_predictions

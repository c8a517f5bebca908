"""Shared model utilities: categorical features, count-weighted training and artifact storage."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.operators.frames import create_literal_df
from leadledger.sources.files import materialize, resolve_output_dir
from leadledger.sources.publishing import publish_table
from leadledger.sources.store import VersionedDirectory

log = logging.getLogger(__name__)

# Features available when a counsel is created.
INTAKE_FEATURES = (
    "channel_path",
    "product_type",
    "subscription_type",
    "vehicle_type",
    "ownership_type",
    "insurance_type",
    "vehicle_usage_code",
    "is_renewal",
)

# Feature hashing avoids collecting a vocabulary, and unseen categories have no effect.
NUM_HASH_FEATURES = 2**14
L2_REG_PARAM = 0.01
MAX_ITERATIONS = 50


def with_categorical_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Cast feature columns to strings, treating null as a separate category."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit("<null>"))
            for name in feature_cols
        }
    )


def fit(
    weighted_df: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> PipelineModel:
    """Fit an estimator on one weighted row per combination of categorical features and ``label``.

    Only the pre-aggregation scans the full training set; iterations read the aggregated rows.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        materialize(weighted_df.hint("rebalance"), "training")
    )


def fit_classifier(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from categorical features.

    A pseudocount of 0.5 per class keeps the model defined when either or both classes are missing.
    """
    pseudocounts = create_literal_df(
        train_df.sparkSession, ["label", "count"], [(0, 0.5), (1, 0.5)]
    )
    weighted_df = (
        train_df.groupBy(*feature_cols, "label")
        .count()
        .unionByName(pseudocounts, allowMissingColumns=True)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS
    )
    return fit(weighted_df, feature_cols, estimator)


def with_log_odds(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the classifier's ``log_odds`` for the positive class."""
    log_odds = vector_to_array(F.col("rawPrediction"))[1]
    return model.transform(df).select(*df.columns, log_odds.alias("log_odds"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def evaluate_classifier(scores: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC on labelled rows; AUC requires both classes."""
    labelled = scores.filter(F.col("label").isNotNull())
    row_count, positive_rate, mean_score = labelled.agg(
        F.count("*"), F.avg("label"), F.avg("score")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return {
        "labelled_rows": row_count,
        "share_of_label": positive_rate,
        "mean_score": mean_score,
        "area_under_roc": (
            evaluator.evaluate(labelled)
            if row_count and 0 < positive_rate < 1
            else None
        ),
    }


class ModelArtifactStore:
    """Storage for a model's fitted pipeline, latest scores and evaluation metrics."""

    def __init__(self, spark: SparkSession, out_dir: str | None, name: str) -> None:
        self.path = f"{resolve_output_dir(spark, out_dir)}/{name}"
        self.fitted = VersionedDirectory(spark, f"{self.path}/model")

    def save(self, model: PipelineModel, **lookups: DataFrame) -> None:
        """Publish a model together with any lookup tables required for scoring."""

        def write_artifacts(version_dir: str) -> None:
            model.save(f"{version_dir}/stages")
            for name, df in lookups.items():
                df.write.parquet(f"{version_dir}/{name}")

        self.fitted.publish(write_artifacts)

    def load(self) -> PipelineModel:
        """Load the most recently saved model."""
        return PipelineModel.load(f"{self.fitted.current_part()}/stages")

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table saved with the current model."""
        return self.fitted.spark.read.parquet(f"{self.fitted.current_part()}/{name}")

    def publish_scores(self, scores: DataFrame) -> DataFrame:
        """Publish the latest scores and return the published table."""
        return publish_table(scores, self.path, "scores")

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log evaluation metrics and publish them as a table."""
        log.info("quality of %s: %s", self.path, dict(metrics))
        rows = [
            (name, float(value)) for name, value in metrics.items() if value is not None
        ]
        metrics_df = create_literal_df(self.fitted.spark, ["measure", "value"], rows)
        publish_table(metrics_df, self.path, "quality")

"""RFM segmentation of members by the recency, frequency and monetary value of their sales."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import lookup
from leadledger.functions.times import day_of
from leadledger.parallel import run_concurrently
from leadledger.plans.reports.members import member_results
from leadledger.sources.files import materialize
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, open_tables

FEATURES = ("idle_days", "log_deals", "log_premium")

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def _standardize(feature: str, spread: Row) -> Column:
    """Scale a feature to zero mean and unit variance, or return 0 if it is constant."""
    if spread.lowest == spread.highest:
        return F.lit(0.0)
    return (F.col(feature) - spread.mean) / spread.deviation


def with_segment(members: DataFrame, num_segments: int) -> DataFrame:
    """Cluster members on standardized features; number segments by ascending mean log premium."""
    agg_funcs = {
        "mean": F.avg,
        "deviation": F.stddev_pop,
        "lowest": F.min,
        "highest": F.max,
    }
    feature_stats = members.agg(
        *(
            F.struct(
                *(agg_func(feature).alias(name) for name, agg_func in agg_funcs.items())
            )
            for feature in FEATURES
        )
    ).first()
    # Spark's k-means needs at least two distinct points.
    if all(stats.lowest == stats.highest for stats in feature_stats):
        return members.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(
        F.array(*map(_standardize, FEATURES, feature_stats))
    )
    features_df = members.withColumn("features", feature_vector)
    models_by_seed = run_concurrently(
        members.sparkSession,
        lambda seed: KMeans(k=num_segments, seed=seed).fit(features_df),
        SEEDS,
    )
    best_model = min(
        models_by_seed.values(), key=lambda model: model.summary.trainingCost
    )
    premiums = [
        centroid[FEATURES.index("log_premium")]
        for centroid in best_model.clusterCenters()
    ]
    ranked_clusters = sorted(range(len(premiums)), key=premiums.__getitem__)
    segment = lookup(
        "prediction", {cluster: rank for rank, cluster in enumerate(ranked_clusters)}
    )
    return best_model.transform(features_df).select(
        *members.columns, segment.alias("segment")
    )


def member_segments(
    spark: SparkSession,
    source: Source,
    *,
    run_day: date,
    segments: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign a segment to each reportable member with a dated deal; 0 has the lowest premiums.

    Each segment's size and feature means are written to the ``member_segment_profiles`` table.
    """
    idle_days = F.datediff(F.lit(run_day), day_of("last_deal_at"))
    member_features = (
        member_results(open_tables(spark, source))
        .filter(F.col("last_deal_at").isNotNull())
        .select(
            "member_id",
            "deal_count",
            "total_premium",
            F.greatest(idle_days, F.lit(0)).alias("idle_days"),
            F.log("deal_count").alias("log_deals"),
            F.log1p(F.greatest("total_premium", F.lit(0))).alias("log_premium"),
        )
    )
    segmented_df = with_segment(
        materialize(member_features, "member-features"), segments
    )
    profiles = segmented_df.groupBy("segment").agg(
        F.count("*").alias("member_count"),
        *(
            F.avg(name).alias(f"mean_{name}")
            for name in (*FEATURES, "deal_count", "total_premium")
        ),
    )
    publish_table(profiles, out_dir, "member_segment_profiles")
    return segmented_df.select(
        "member_id", "deal_count", "total_premium", "idle_days", "segment"
    )

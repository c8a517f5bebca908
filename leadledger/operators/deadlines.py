"""Check whether vehicles in comparison requests receive an estimate by the deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.functions.times import interval_literal, time_bucket

QUOTE_DEADLINE = timedelta(hours=4)


def deadline_outcomes(
    vehicles: DataFrame, estimates: DataFrame, deadline: timedelta = QUOTE_DEADLINE
) -> DataFrame:
    """Summarize the on-time estimates per request vehicle. Both inputs must be deduplicated.

    With time buckets of width ``deadline``, an on-time estimate falls in the request's bucket or
    the next. Including the bucket in the join key excludes estimates in all other buckets, however
    many a vehicle has.
    """
    requested_at = F.col("requested_at")
    estimated_at = F.col("estimated_at")
    bucket = time_bucket(requested_at, deadline)
    requests = vehicles.select(
        "request_vehicle_id", F.col("created_at").alias("requested_at")
    )
    bucketed_estimates = estimates.select(
        "request_vehicle_id",
        F.col("created_at").alias("estimated_at"),
        time_bucket("created_at", deadline).alias("slot"),
    )
    timely_estimates = (
        requests.withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .join(bucketed_estimates, ["request_vehicle_id", "slot"])
        .filter(
            estimated_at.between(
                requested_at, requested_at + interval_literal(deadline)
            )
        )
        .drop("slot")
    )
    return (
        requests.unionByName(timely_estimates, allowMissingColumns=True)
        .groupBy("request_vehicle_id", "requested_at")
        .agg(
            F.count(estimated_at).alias("timely_count"),
            F.min(estimated_at).alias("first_estimate_at"),
        )
        .withColumn("overdue", F.col("timely_count") == 0)
    )

"""The activity rule: a member is active if they closed a contract in the last 60 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.config import CURRENT
from leadledger.functions.basics import coalesce_zero
from leadledger.functions.times import interval_literal, time_bucket
from leadledger.operators.frames import join_many_to_one

LOOK_BACK = CURRENT.look_back

_HOUR = timedelta(hours=1)


def with_prior_activity(
    contracts: DataFrame,
    look_back: timedelta = LOOK_BACK,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_60d_count``: the member's contract count in ``[deal_at - look_back, deal_at)``.

    Contracts with a null member or deal time get 0 and are excluded from all counts. Counts are
    computed separately within each ``partition_columns`` group. ``look_back`` must be whole hours.

    To avoid a self-join or sending all of a member's contracts to one task, contracts are
    pre-aggregated by timestamp. The rolling count at a timestamp is then the count at the start
    of its hour plus the deltas earlier in that hour.
    """
    member_keys = [*partition_columns, "user_id"]
    join_keys = [*member_keys, "deal_at"]
    timestamp_counts, hourly_counts = _count_deals(contracts, member_keys)
    # The start-of-hour count has a null timestamp, so it sorts first within its hour.
    earlier_in_hour = (
        Window.partitionBy(*member_keys, "hour")
        .orderBy(time_bucket("deal_at", timedelta(microseconds=1)).asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rolling_counts = (
        _changes(timestamp_counts, member_keys, look_back)
        .unionByName(
            _counts_at_hour_start(hourly_counts, member_keys, look_back),
            allowMissingColumns=True,
        )
        .withColumn("prior_deals", F.sum("step").over(earlier_in_hour))
        .filter("is_deal")
        .select(*join_keys, "prior_deals")
    )
    joined = join_many_to_one(contracts, rolling_counts, join_keys, "left")
    return joined.selectExpr(
        *contracts.columns, "coalesce(prior_deals, 0) AS prev_60d_count"
    )


def _count_deals(
    contracts: DataFrame, member_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Count each member's deals by timestamp and by hour in a single shuffle."""
    counts = (
        contracts.filter(F.col("user_id").isNotNull() & F.col("deal_at").isNotNull())
        .withColumn("hour", time_bucket("deal_at", _HOUR))
        .withColumn("deal_at", F.explode(F.array("deal_at", F.lit(None))))
        .groupBy(*member_keys, "hour", "deal_at")
        .agg(F.count("*").alias("count"), F.count("deal_at").alias("timed"))
    )
    # A filter on the grouping key would be pushed down, giving each branch its own shuffle.
    return counts.filter("timed > 0"), counts.filter("timed = 0")


def _changes(
    timestamp_counts: DataFrame, member_keys: list[str], look_back: timedelta
) -> DataFrame:
    """Return rolling count deltas: positive at each deal time, negative ``look_back`` later."""
    is_deal = F.col("is_deal")
    deal_at = F.col("deal_at")
    count = F.col("count")
    return (
        timestamp_counts.withColumn("is_deal", F.explode(F.lit([True, False])))
        .select(
            *member_keys,
            is_deal,
            F.when(is_deal, deal_at)
            .otherwise(deal_at + interval_literal(look_back))
            .alias("deal_at"),
            F.when(is_deal, count).otherwise(-count).alias("step"),
        )
        .withColumn("hour", time_bucket(deal_at, _HOUR))
    )


def _counts_at_hour_start(
    hourly_counts: DataFrame, member_keys: list[str], look_back: timedelta
) -> DataFrame:
    """Return each member's rolling count at the start of every hour in which they made a deal."""
    member_window = Window.partitionBy(*member_keys).orderBy("hour")

    def count_deals_through(hours_ago: int) -> Column:
        frame = member_window.rangeBetween(Window.unboundedPreceding, -hours_ago)
        return coalesce_zero(F.sum("count").over(frame))

    opening_count = count_deals_through(1) - count_deals_through(look_back // _HOUR + 1)
    return hourly_counts.select(*member_keys, "hour", opening_count.alias("step"))

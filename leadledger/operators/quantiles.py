"""Exact integer quantiles for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.operators.frames import join_many_to_one
from leadledger.operators.sequences import with_running_total

VALUES_PER_BLOCK = 65_536


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles: the value at rank ceil(q * n) in each group of n values.

    Args:
        histogram: One row per group and distinct non-null ``value``, with its ``count``.
        probabilities: Maps each output column to its quantile probability q.
    """
    block = F.floor(F.col(value) / VALUES_PER_BLOCK)
    cumulative_counts = with_running_total(
        histogram, "reached", "count", keys, [value], block
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("size"))

    def quantile(q: Fraction) -> Column:
        reaches_rank = F.col("reached") * q.denominator >= F.col("size") * q.numerator
        return F.min(F.when(reaches_rank, F.col(value)))

    return (
        join_many_to_one(cumulative_counts, group_sizes, keys)
        .groupBy(*keys)
        .agg(*(quantile(q).alias(name) for name, q in probabilities.items()))
    )

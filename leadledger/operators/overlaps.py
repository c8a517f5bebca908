"""Detect overlapping coverage intervals per car without pairwise comparison.

A placeholder VIN can map millions of contracts to one "car", so a pairwise self-join is
infeasible. Overlaps are counted from running totals of starts and ends, and the minimum
conflicting counsel id is found from a few candidates per dyadic (power-of-two) time segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.functions.basics import coalesce_zero
from leadledger.operators.frames import top_per_key
from leadledger.sources.files import materialize

_SEGMENT_KEY = ["car", "level", "position", "fills"]


def find_coverage_conflicts(coverages: DataFrame) -> DataFrame:
    """Return coverages that overlap another for the same car, unless one renews the other.

    Args:
        coverages: One row per ``car`` and ``counsel_id``, with ``origin_id`` (the counsel that
            it renews, or null) and a non-empty date interval ``[starts_on, ends_on)``.

    Returns:
        ``car``, ``counsel_id``, ``clash_count`` and ``first_other_counsel_id``.
    """
    overlapping = materialize(
        _find_overlapping_coverages(coverages), "contested-covers"
    )
    coverage_key = ["car", "counsel_id"]
    return (
        overlapping.join(_find_min_conflicting_counsel(overlapping), coverage_key)
        .join(_count_renewal_overlaps(overlapping), coverage_key, "left")
        .select(
            *coverage_key,
            (F.col("overlaps") - coalesce_zero("excused")).alias("clash_count"),
            "first_other_counsel_id",
        )
    )


def _find_overlapping_coverages(coverages: DataFrame) -> DataFrame:
    """Return coverages that overlap others, with the overlap count in ``overlaps``.

    Intervals are coordinate-compressed to ``[first, last)`` over the car's distinct start dates,
    whose count is ``start_days``. Two coverages overlap only if they share one of those dates.
    """

    def boundary_event(date_column: str, opens: int) -> Column:
        return F.struct(F.col(date_column).alias("day"), F.lit(opens).alias("opens"))

    # Pre-aggregation limits these windows to one row per car and date, even for hot keys.
    car_window = Window.partitionBy("car")
    preceding_window = car_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = car_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start_day_count = F.count_if(F.col("opens") > 0)
    daily_counts = (
        coverages.select(
            "car",
            F.inline(
                F.array(boundary_event("starts_on", 1), boundary_event("ends_on", 0))
            ),
        )
        .groupBy("car", "day")
        .agg(F.sum("opens").alias("opens"), F.sum(1 - F.col("opens")).alias("closes"))
        .select(
            "car",
            "day",
            F.sum("opens").over(preceding_window).alias("opened"),
            F.sum("closes").over(running_window).alias("closed"),
            start_day_count.over(preceding_window).alias("rank"),
            start_day_count.over(car_window).alias("start_days"),
            F.sum("opens").over(car_window).alias("covers"),
        )
        .filter(F.col("covers") > 1)
    )
    counts_at_start = daily_counts.select(
        "car", F.col("day").alias("starts_on"), F.col("rank").alias("first"), "closed"
    )
    counts_at_end = daily_counts.select(
        "car",
        F.col("day").alias("ends_on"),
        F.col("rank").alias("last"),
        "opened",
        "start_days",
    )
    return (
        coverages.join(counts_at_start, ["car", "starts_on"])
        .join(counts_at_end, ["car", "ends_on"])
        .withColumn("overlaps", F.col("opened") - F.col("closed") - 1)
        .filter(F.col("overlaps") > 0)
        .select(
            "car", "counsel_id", "origin_id", "first", "last", "start_days", "overlaps"
        )
    )


def _count_renewal_overlaps(overlapping: DataFrame) -> DataFrame:
    """Count each coverage's overlaps with its origin or its renewals, as ``excused``."""
    origins = overlapping.select(
        "car",
        F.col("counsel_id").alias("origin_id"),
        F.col("first").alias("origin_first"),
        F.col("last").alias("origin_last"),
    )
    overlaps_origin = (F.col("first") < F.col("origin_last")) & (
        F.col("origin_first") < F.col("last")
    )
    return (
        overlapping.filter(F.col("origin_id") != F.col("counsel_id"))
        .join(origins, ["car", "origin_id"])
        .filter(overlaps_origin)
        .select("car", F.sort_array(F.array("counsel_id", "origin_id")).alias("pair"))
        .distinct()
        .select("car", F.explode("pair").alias("counsel_id"))
        .groupBy("car", "counsel_id")
        .agg(F.count("*").alias("excused"))
    )


def _explode_dyadic_segments(overlapping: DataFrame) -> DataFrame:
    """Explode each coverage into dyadic (aligned power-of-two) segments.

    Emits the minimal set of segments that partition its interval (``fills`` is true), plus the
    segment containing its start at every level. Two coverages overlap if and only if one starts
    in a segment that the other fills.
    """

    def segment(position: Column, fills: bool) -> Column:
        return F.struct(position.alias("position"), F.lit(fills).alias("fills"))

    low = F.expr("shiftright(first - 1, level) + 1")
    high = F.expr("shiftright(last, level)")
    candidates = F.array(
        segment(F.expr("shiftright(first, level)"), fills=False),
        segment(F.when((low < high) & (low % 2 == 1), low), fills=True),
        segment(F.when((low < high) & (high % 2 == 1), high - 1), fills=True),
    )
    levels = F.sequence(F.lit(0), F.length(F.bin("start_days")) - 1)
    return (
        overlapping.withColumn("level", F.explode(levels))
        .select("car", "counsel_id", "origin_id", "level", F.inline(candidates))
        .filter(F.col("position").isNotNull())
    )


def _find_min_conflicting_counsel(overlapping: DataFrame) -> DataFrame:
    """Return the minimum conflicting counsel id per coverage, omitting those with no conflict.

    A coverage cannot conflict with itself, its origin or its renewals. Its minimum in a segment
    is therefore among the three smallest ids of some origin, and at most five smaller ids among
    those are excluded. Keeping six candidates per segment thus guarantees an exact result.
    """
    segments = _explode_dyadic_segments(overlapping)
    top_per_origin = top_per_key(
        segments, [*_SEGMENT_KEY, "origin_id"], ["counsel_id"], 3
    )
    candidates = top_per_key(top_per_origin, _SEGMENT_KEY, ["counsel_id"], 6).select(
        "car",
        "level",
        "position",
        (~F.col("fills")).alias("fills"),
        F.col("counsel_id").alias("other_id"),
        F.col("origin_id").alias("other_origin_id"),
    )
    counsel_id = F.col("counsel_id")
    other_id = F.col("other_id")
    is_renewal_pair = other_id.eqNullSafe(F.col("origin_id")) | counsel_id.eqNullSafe(
        F.col("other_origin_id")
    )
    return (
        segments.join(candidates, _SEGMENT_KEY)
        .filter((other_id != counsel_id) & ~is_renewal_pair)
        .groupBy("car", "counsel_id")
        .agg(F.min(other_id).alias("first_other_counsel_id"))
    )

"""Ordered window operations for skewed keys that may be too large for one task.

A regular window sorts all rows of a key in one task. These transforms split each key's rows
into *blocks*, such as time or id ranges, process the blocks in parallel, and combine only a few
rows per block. ``block`` must be non-decreasing in ``order``; block size affects performance
but never results. Keys and blocks must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadledger.functions.basics import ColumnOrName, coalesce_zero, total
from leadledger.operators.frames import join_many_to_one
from leadledger.sources.files import materialize

HOT_KEY_ROW_THRESHOLD = 5_000
ROWS_PER_TASK = 1_000_000

SequenceTransform = Callable[
    [DataFrame, str, str, Sequence[str], Column | None], DataFrame
]


def apply_sequence_transform(
    rows: DataFrame,
    transform: SequenceTransform,
    value: str,
    key: str,
    order: Sequence[str],
    crowded_above: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Apply ``with_neighbours`` or ``runs`` to each key's deduplicated rows.

    Blocks require extra shuffles, so they are used only for hot keys, found by a count over the
    key column. Hot keys are range-partitioned by ``order`` into blocks that stay evenly sized
    even if all timestamps are equal. Other keys are shuffled and sorted only once, with the
    number of partitions based on their row count.
    """
    # Keys at or below the threshold are counted together under a null key.
    hot_key = F.when(F.col("count") > crowded_above, F.col(key)).alias(key)
    key_counts = materialize(
        rows.groupBy(key).count().groupBy(hot_key).agg(F.sum("count").alias("count")),
        "crowded-keys",
    )
    is_hot_key = F.col(key).isNotNull()
    hot_row_count, regular_row_count = key_counts.agg(
        total("count", is_hot_key), total("count", ~is_hot_key)
    ).first()

    def transform_regular_keys(regular_rows: DataFrame) -> DataFrame:
        repartitioned = regular_rows.repartition(
            *_get_partition_args(rows, regular_row_count), key
        )
        return transform(
            _deduplicate_by_sort(repartitioned, key, order), value, key, order, None
        )

    if not hot_row_count:
        return transform_regular_keys(rows)
    # Deduplicate first: duplicates compress so well that Spark would not detect the join skew.
    rows, hot_keys = rows.distinct(), key_counts.filter(is_hot_key)
    hot_rows = join_many_to_one(rows, hot_keys, key, "left_semi").repartitionByRange(
        *_get_partition_args(rows, hot_row_count), key, *order
    )
    hot_result = transform(hot_rows, value, key, order, F.spark_partition_id())
    return hot_result.unionByName(
        transform_regular_keys(join_many_to_one(rows, hot_keys, key, "left_anti"))
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row."""
    rows = rows.withColumn("_block", block)
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_total = F.sum("_total").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_total"))
        .select(*keys, "_block", coalesce_zero(preceding_total).alias("_carried"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_sum = F.sum(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(block_offsets, [*keys, "_block"])
        .withColumn(name, F.col("_carried") + coalesce_zero(running_sum))
        .drop("_block", "_carried")
    )


def with_neighbours(
    rows: DataFrame, value: str, key: str, order: Sequence[str], block: Column | None
) -> DataFrame:
    """Add the lag and lead of ``value`` per key, as ``previous.value`` and ``next.value``.

    The struct itself is null when there is no adjacent row, which distinguishes a missing row
    from a row whose value is null.
    """
    value_struct = F.struct(F.col(value).alias("value"))
    rows, block_window = _build_block_window(rows, key, order, block)
    rows = rows.withColumns(
        {
            "previous": F.lag(value_struct).over(block_window),
            "next": F.lead(value_struct).over(block_window),
        }
    )
    if block is None:
        return rows
    cross_block_window = _build_cross_block_window(
        key, order, F.col("previous").isNull() | F.col("next").isNull()
    )
    return rows.withColumns(
        {
            "previous": F.coalesce(
                "previous", F.lag(value_struct).over(cross_block_window)
            ),
            "next": F.coalesce("next", F.lead(value_struct).over(cross_block_window)),
        }
    ).drop("_block")


def runs(
    rows: DataFrame, value: str, key: str, order: Sequence[str], block: Column | None
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value`` into one row per run.

    The first column of ``order`` is the timestamp. A run lasts from ``started_at``, the time of
    its first row, to ``ended_at``, the start of the next run (null for a key's last run).
    """
    time_column = order[0]
    run_number = F.col("_place")

    def is_run_start(window: WindowSpec) -> Column:
        return ~F.lag(value).over(window).eqNullSafe(F.col(value))

    rows, block_window = _build_block_window(rows, key, order, block)
    run_starts = (
        rows.withColumn("_starts", is_run_start(block_window))
        .filter("_starts")
        .withColumns(
            {
                "_place": F.row_number().over(block_window),
                "ended_at": F.lead(time_column).over(block_window),
            }
        )
    )
    if block is not None:
        # A block's first run may continue the previous run, which then ends at the block's second.
        cross_block_window = _build_cross_block_window(
            key, order, (run_number <= 2) | F.col("ended_at").isNull()
        )
        run_starts = (
            run_starts.withColumn(
                "_starts", (run_number > 1) | is_run_start(cross_block_window)
            )
            .filter("_starts")
            .withColumn(
                "ended_at",
                F.coalesce("ended_at", F.lead(time_column).over(cross_block_window)),
            )
        )
    return run_starts.select(
        key, value, F.col(time_column).alias("started_at"), "ended_at"
    )


def _get_partition_args(rows: DataFrame, row_count: int) -> list[int]:
    """Return ``[num_partitions]``, or an empty list if ``row_count`` rows fit in one task.

    Without an explicit count, Spark coalesces partitions by compressed size, which greatly
    underestimates the memory needed to sort their rows.
    """
    min_partitions = math.ceil(row_count / ROWS_PER_TASK)
    return (
        [max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)]
        if min_partitions > 1
        else []
    )


def _deduplicate_by_sort(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate rows using a sort that downstream windows ordered by ``order`` can reuse.

    ``distinct`` would hold all of a task's rows in two hash tables in addition to that sort.
    """
    sort_columns = [
        *order,
        *(name for name in rows.columns if name not in (key, *order)),
    ]
    row = F.struct(*sort_columns)
    is_new = (
        ~F.lag(row).over(Window.partitionBy(key).orderBy(*sort_columns)).eqNullSafe(row)
    )
    return rows.withColumn("_is_new", is_new).filter("_is_new").drop("_is_new")


def _build_block_window(
    rows: DataFrame, key: str, order: Sequence[str], block: Column | None
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows and a per-key window, adding ``_block`` to both if ``block`` is given."""
    if block is None:
        return rows, Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_block", block), Window.partitionBy(key, "_block").orderBy(
        *order
    )


def _build_cross_block_window(
    key: str, order: Sequence[str], is_boundary: Column
) -> WindowSpec:
    """Build a window that groups a key's block boundary rows and partitions the rest by block."""
    return Window.partitionBy(key, F.when(~is_boundary, F.col("_block"))).orderBy(
        *order
    )

"""General-purpose DataFrame transformations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadledger.functions.basics import ColumnOrName, as_column

# Salt buckets per key. A small group occupies at most as many buckets as it has rows.
NUM_SALT_BUCKETS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .toDF(*columns)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter that
    references it. Generator output is not inlined, so this explodes a single-element array.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def top_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows
    per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order`` descending with nulls last."""
    descending = [as_column(column).desc_nulls_last() for column in order]
    return top_per_key(rows, keys, descending, 1).drop("place")


def join_many_to_one(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``left``.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on their partitioning. A side that was just grouped or joined on
    the same key would prevent that. Adding the key's hash to the join keys matches the same
    rows, but gives the join its own partitioning.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.hash(*keys)
    hashed = left.withColumn("_route", key_hash)
    return hashed.join(
        right.withColumn("_route", key_hash), [*keys, "_route"], how
    ).drop("_route")


def with_group_totals(
    rows: DataFrame,
    key: str,
    row_id: str,
    totals: Mapping[str, tuple[Callable[[ColumnOrName], Column], Column]],
) -> DataFrame:
    """Add per-key aggregates to every row without shuffling a whole key into one task.

    Each key is salted by ``row_id``. Partial aggregates are computed per salt bucket, merged
    per key, and joined back to the rows on key and salt.

    Args:
        totals: Maps each new column to an aggregate function and its input. The function must
            be able to merge its own partial results (``F.sum``, ``F.min`` or ``F.max``).
            Rows with a null key get nulls.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), F.lit(NUM_SALT_BUCKETS))
    )
    partial_totals = salted.groupBy(key, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    key_window = Window.partitionBy(key)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(group_totals, [key, "_salt"], "left").drop("_salt")


def aggregate_column_metrics(
    rows: DataFrame, table_name: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute column metrics in one scan, returning a row per column even for an empty table.

    Args:
        metrics: Maps each column to its named SQL aggregates, with ``{}`` as a placeholder for
            the column. All columns must use the same metric names.

    Returns:
        ``table_name``, ``column_name``, ``row_count``, ``null_count`` and the named aggregates.
    """

    def build_struct_sql(column: str, aggregates: Mapping[str, str]) -> str:
        templates = {
            "row_count": "count(*)",
            "null_count": "count(*) - count({})",
            **aggregates,
        }
        fields = (
            f"{sql.format(f'`{column}`')} AS {name}" for name, sql in templates.items()
        )
        return f"struct('{column}' AS column_name, {', '.join(fields)})"

    column_metrics = F.array(
        *(F.expr(build_struct_sql(*item)) for item in metrics.items())
    )
    return rows.agg(column_metrics.alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )

"""Connected components for edges that already form star graphs, with one shuffle per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tasks import materialize
from leadledger.operators.frames import join_many_to_one

_JUMPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges point from ``high`` to ``low``. In each iteration, a node keeps its smallest target and
    redirects its other targets to that one, then pointer jumping shortens the paths. Edges are
    grouped by ``high``, so a hub with a small id never has its edges collected into one group.
    """
    while True:
        adjacency = edges.groupBy("high").agg(
            F.sort_array(F.collect_set("low")).alias("lows")
        )
        adjacency = materialize(adjacency, "links")
        min_target = F.col("lows")[0]
        parents = adjacency.select(
            F.col("high").alias("node"), min_target.alias("root")
        )
        sources = F.array_append(F.array_remove("lows", min_target), F.col("high"))
        edges = adjacency.select(
            F.explode(sources).alias("high"),
            min_target.alias("low"),
            F.size("lows").alias("targets"),
        )
        next_hops = with_root(edges, parents, "low", "next")
        if next_hops.filter("targets > 1 OR next <> low").isEmpty():
            return parents
        for _ in range(_JUMPS_PER_STEP):
            edges = with_root(edges, parents, "low", "low")


def with_root(
    df: DataFrame, roots: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add each node's root as ``output_column``. A node missing from ``roots`` is its own root."""
    joined = join_many_to_one(
        df, roots.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn(output_column, F.coalesce("root", node_column)).drop(
        "root"
    )

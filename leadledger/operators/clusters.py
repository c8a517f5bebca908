"""Cluster records that share a value, directly or transitively, using connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.operators.chains import resolve_chains
from leadledger.operators.frames import join_many_to_one
from leadledger.sources.files import materialize


def with_cluster_id(records: DataFrame, key: str, values_column: str) -> DataFrame:
    """Add ``cluster_id``: the smallest key among the records connected through shared values.

    For each value in the array ``values_column``, a record is linked only to the smallest key
    with that value, so the edge count is linear rather than quadratic, even for hot values.
    """
    exploded = records.select(
        F.col(key).alias("high"), F.explode(values_column).alias("value")
    )
    shared_values = (
        exploded.groupBy("value")
        .agg(F.min("high").alias("low"), F.max("high").alias("last"))
        .filter(F.col("low") != F.col("last"))
    )
    edges = join_many_to_one(exploded, shared_values, "value")
    return merge_connected_components(
        records.withColumn("cluster_id", F.col(key)), "cluster_id", edges
    )


def merge_connected_components(
    df: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Replace each key in ``column`` with the smallest key in its connected component.

    Until no edges (``high``, ``low``) remain, each key is attached to its smallest neighbour and
    each resulting tree is contracted to its root. This at least halves a component every two
    iterations, regardless of its shape.
    """
    edges = _normalize_edges(edges)
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(_build_root_mapping(edges))
        # All edges into a hub become identical here, so deduplicate them before the next join.
        remapped_edges = _remap_keys(edges, "high", mappings[-1]).distinct()
        edges = _normalize_edges(_remap_keys(remapped_edges, "low", mappings[-1]))

    return (
        _remap_keys(df, column, reduce(_compose_mappings, reversed(mappings)))
        if mappings
        else df
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the higher key to the lower, and deduplicate."""
    endpoints = [
        F.greatest("high", "low").alias("high"),
        F.least("high", "low").alias("low"),
    ]
    return materialize(
        edges.filter(F.col("high") != F.col("low")).select(endpoints).distinct(),
        "links",
    )


def _build_root_mapping(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a smaller neighbour to the ``root_id`` it is merged into."""
    parent_candidates = edges.select(F.col("high").alias("node"), "low").unionByName(
        edges.select(F.col("low").alias("node")), allowMissingColumns=True
    )
    forest = parent_candidates.groupBy("node").agg(F.min("low").alias("parent"))
    merged = resolve_chains(forest, "node", "parent").filter(F.col("depth") > 0)
    return merged.select("node", "root_id")


def _remap_keys(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the keys in ``column`` with their mapped roots, leaving unmapped keys unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("root_id").alias("merged_into")
    )
    joined = join_many_to_one(df, targets, column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two successive root mappings into one."""
    return _remap_keys(earlier, "root_id", later).unionByName(later)

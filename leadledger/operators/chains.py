"""Traverse parent-child hierarchies of any depth, including those with cycles.

Pointer jumping multiplies the distance covered on every pass, so a chain of a million edges
takes ten passes. Each pass is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions.basics import case_when
from leadledger.operators.frames import join_many_to_one, union_all
from leadledger.sources.files import materialize

ROOT = "root"
DANGLING = "dangling"
CYCLE = "cycle"

# Jumps within a pass share one shuffle of the lookup table and one write.
POINTER_JUMPS_PER_PASS = 3


def resolve_chains(
    nodes: DataFrame, key: str, parent: str, label: Column | None = None
) -> DataFrame:
    """Resolve each node to its root by following parent pointers. ``key`` must be unique.

    Returns:
        ``key`` and its ``outcome``: ``root`` if the chain ends at a node without a parent,
        ``dangling`` if it ends at a node whose parent does not exist, and ``cycle`` if it never
        ends. Except for cycles, ``root_id`` is the final node and ``depth`` is the number of edges
        to it. If ``label`` is given, ``path`` lists the labels from the root down to the node.
    """
    path_columns = [F.array(label).alias("path")] if label is not None else []
    edges = nodes.select(
        F.col(key).alias("node"), F.col(parent).alias("parent"), *path_columns
    )
    roots = edges.filter(F.col("parent").isNull()).withColumns(
        {
            "root_id": F.col("node"),
            "depth": F.lit(0).cast("long"),
            "outcome": F.lit(ROOT),
        }
    )

    # A walk resolves as soon as it reaches a root, so roots (most of the rows) skip the loop.
    resolved_parts: list[DataFrame] = []
    walks = materialize(_initialize_walks(edges), "chains")
    prev_unresolved_count = None
    while True:
        resolved_parts.append(walks.filter(F.col("outcome").isNotNull()))
        unresolved = walks.filter(F.col("outcome").isNull())
        unresolved_count = unresolved.count()
        # Each pass resolves an acyclic chain's top unresolved node, so no progress means cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        lookup = union_all([*resolved_parts, unresolved])
        for _ in range(POINTER_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, lookup)
        walks = materialize(unresolved, "chains")
        prev_unresolved_count = unresolved_count

    cycles = unresolved.select("node", F.lit(CYCLE).alias("outcome"))
    resolved = union_all([roots.drop("parent"), *resolved_parts])
    return (
        resolved.unionByName(cycles, allowMissingColumns=True)
        .withColumn("depth", F.col("depth").cast("int"))
        .withColumnRenamed("node", key)
    )


def _join_ancestor(
    walks: DataFrame, lookup: DataFrame, pointer_column: str
) -> DataFrame:
    """Left join the ``lookup`` row referenced by ``pointer_column`` as the struct ``up``."""
    targets = lookup.select(
        F.col("node").alias(pointer_column), F.struct("*").alias("up")
    )
    return join_many_to_one(walks, targets, pointer_column, "left")


def _initialize_walks(edges: DataFrame) -> DataFrame:
    """Advance each non-root node to its parent, leaving ``outcome`` null if still unresolved."""
    joined = _join_ancestor(edges.filter(F.col("parent").isNotNull()), edges, "parent")
    is_orphan = F.col("up").isNull()
    state = {
        "root_id": F.coalesce("up.node", "node"),
        "depth": (~is_orphan).cast("long"),
        "outcome": case_when(
            [(is_orphan, DANGLING), (F.col("up.parent").isNull(), ROOT)]
        ),
    }
    if "path" in edges.columns:
        state["path"] = F.coalesce(F.concat("up.path", "path"), "path")
    return joined.withColumns(state).drop("parent", "up")


def _jump_pointers(walks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Perform one pointer jump, extending each walk with that of its current ancestor."""
    extended = {
        "root_id": F.col("up.root_id"),
        "depth": F.col("depth") + F.col("up.depth"),
        "outcome": F.col("up.outcome"),
    }
    if "path" in walks.columns:
        extended["path"] = F.concat("up.path", F.slice("path", 2, F.size("path")))
    updates = {name: F.coalesce(value, name) for name, value in extended.items()}
    return _join_ancestor(walks, lookup, "root_id").withColumns(updates).drop("up")


def ancestors(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Pair each node with itself and every existing ancestor exactly once, even in a cycle.

    The closure table has one row per node and level, so it suits code tables, not fact tables.
    """
    paths = nodes.select(
        F.col(key).alias("node"),
        F.col(parent).alias("parent"),
        F.array(key).alias("trail"),
    )
    while True:
        lookup = paths
        for _ in range(POINTER_JUMPS_PER_PASS):
            extended_path = F.coalesce(F.array_union("trail", "up.trail"), "trail")
            # A jump that adds no new node has traversed a complete cycle.
            next_parent = F.when(
                F.size(extended_path) > F.size("trail"), F.col("up.parent")
            )
            paths = _join_ancestor(paths, lookup, "parent").select(
                "node", next_parent.alias("parent"), extended_path.alias("trail")
            )
        paths = materialize(paths, "ancestors")
        if paths.filter(F.col("parent").isNotNull()).isEmpty():
            return paths.select(
                F.col("node").alias(key), F.explode("trail").alias("ancestor_id")
            )

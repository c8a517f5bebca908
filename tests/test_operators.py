"""Check operators that avoid pairwise joins and skew against brute force on random data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from leadledger.operators import sequences
from leadledger.operators.activity import LOOK_BACK, with_prior_activity
from leadledger.operators.chains import ancestors, resolve_chains
from leadledger.operators.clusters import with_cluster_id
from leadledger.operators.frames import with_group_totals
from leadledger.operators.overlaps import find_coverage_conflicts
from leadledger.operators.quantiles import exact_quantiles
from tests.building import at, create_df
from tests.comparing import sort_rows, collect_sorted

COVERAGE_SCHEMA = (
    "car string, counsel_id long, origin_id long, starts_on date, ends_on date"
)


def test_prior_activity_matches_brute_force(spark):
    rng = Random(1)

    def random_timestamp():
        return at("01-10 02:00") + timedelta(
            days=rng.choice([0, 1, 59, 60, 61, 120]),
            minutes=rng.choice([0, 0, 30, 60]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )

    deals = [
        (
            counsel_id,
            rng.choice([1, 1, 1, 2, 3, None]),
            random_timestamp() if counsel_id % 11 else None,
        )
        for counsel_id in range(600)
    ]
    valid_deals = [(member_id, ts) for _, member_id, ts in deals if member_id and ts]
    expected = [
        (
            (
                counsel_id,
                member_id,
                end,
                sum(
                    m == member_id and end - LOOK_BACK <= t < end
                    for m, t in valid_deals
                ),
            )
            if end
            else (counsel_id, member_id, None, 0)
        )
        for counsel_id, member_id, end in deals
    ]
    contracts_df = create_df(
        spark, "counsel_id long, user_id long, deal_at timestamp_ntz", deals
    )
    assert collect_sorted(with_prior_activity(contracts_df)) == expected


@pytest.fixture(scope="module")
def histories():
    """Return sorted (key, time, id, value) rows grouped by key, heavily skewed toward key 0."""
    rng = Random(2)
    keys = [0] * 90 + list(range(30))
    rows = sorted(
        (rng.choice(keys), rng.randrange(-99, 99), row_id, rng.choice("aab"))
        for row_id in range(900)
    )
    return [list(history) for _, history in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def small_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def apply_blocked_transform(spark, histories, transform, width):
    df = create_df(spark, "key int, time int, id int, value string", sum(histories, []))
    sequence_args = ("value", "key", ["time", "id"])
    if width == "automatic":
        return sequences.apply_sequence_transform(
            df.union(df), transform, *sequence_args, crowded_above=16
        )
    return transform(df, *sequence_args, F.floor(F.col("time") / width))


@pytest.mark.parametrize("width", [1, 7, 1000, "automatic"])
@pytest.mark.usefixtures("small_partitions")
def test_neighbours_are_independent_of_block_width(spark, histories, width):
    result_df = apply_blocked_transform(
        spark, histories, sequences.with_neighbours, width
    )
    expected = []
    for history in histories:
        values = [None, *(row[3] for row in history), None]
        expected += [
            (row[2], values[i], values[i + 2]) for i, row in enumerate(history)
        ]
    assert collect_sorted(result_df, "id", "previous.value", "next.value") == sort_rows(
        expected
    )


@pytest.mark.parametrize("width", [1, 7, 1000, "automatic"])
@pytest.mark.usefixtures("small_partitions")
def test_runs_are_independent_of_block_width(spark, histories, width):
    expected = []
    for history in histories:
        first_rows = [next(run) for _, run in groupby(history, key=lambda row: row[3])]
        end_times = [*(row[1] for row in first_rows[1:]), None]
        expected += [
            (row[0], row[3], row[1], end)
            for row, end in zip(first_rows, end_times, strict=True)
        ]
    assert collect_sorted(
        apply_blocked_transform(spark, histories, sequences.runs, width)
    ) == sort_rows(expected)


def test_sequence_transform_removes_only_exact_duplicates(spark):
    distinct_rows = [
        (key, ts, value) for key in (1, None) for ts in (1, None) for value in "ab"
    ]
    distinct_rows += [(1, 1, None), (None, None, None)]
    df = create_df(spark, "key int, time int, value string", distinct_rows * 3)
    result_df = sequences.apply_sequence_transform(
        df, sequences.with_neighbours, "value", "key", ["time"]
    )
    assert collect_sorted(result_df, "key", "time", "value") == sort_rows(distinct_rows)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals_are_independent_of_block_width(spark, histories, width):
    df = create_df(spark, "key int, time int, id int, value string", sum(histories, []))
    amount = F.when(F.col("value") == "a", F.col("id"))
    block = F.floor(F.col("time") / width)
    result_df = sequences.with_running_total(
        df, "total", amount, ["key"], ["time", "id"], block
    )
    expected = [
        (
            row[2],
            sum(
                window_row[2] for window_row in history[: i + 1] if window_row[3] == "a"
            ),
        )
        for history in histories
        for i, row in enumerate(history)
    ]
    assert collect_sorted(result_df, "id", "total") == sorted(expected)


def test_group_totals(spark):
    keys = [None if row_id % 7 == 0 else row_id % 3 for row_id in range(300)]
    df = create_df(spark, "id int, key int", enumerate(keys))
    result_df = with_group_totals(df, "key", "id", {"size": (F.sum, F.lit(1))})
    sizes = Counter(key for key in keys if key is not None)
    assert collect_sorted(result_df, "id", "size") == [
        (row_id, sizes.get(key)) for row_id, key in enumerate(keys)
    ]


def test_exact_quantiles(spark):
    rng = Random(3)
    sizes = (1, 2, 10, 11, 500)
    groups = {
        size: sorted(rng.randrange(40) ** 4 for _ in range(size)) for size in sizes
    }
    counts = [
        (size, *pair)
        for size, values in groups.items()
        for pair in Counter(values).items()
    ]
    probabilities = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    histogram_df = create_df(spark, "n int, value long, count long", counts)
    result_df = exact_quantiles(histogram_df, ["n"], "value", probabilities)
    assert collect_sorted(result_df) == [
        (
            size,
            *(
                values[math.ceil(probability * size) - 1]
                for probability in probabilities.values()
            ),
        )
        for size, values in groups.items()
    ]


def generate_parent_graph(longest_chain):
    """Build a parent map with a long chain, a long cycle with a tail, a self-loop and random edges."""
    rng = Random(4)
    parent_candidates = [None, 0, 999_999] * 40 + list(range(200))
    parents = {node: rng.choice(parent_candidates) for node in range(200)}
    parents |= {0: None, 200: 200, 299: 300}
    parents |= {300 + i: 300 + (i + 1) % 37 for i in range(37)}
    return parents | {1000 + i: 999 + i for i in range(longest_chain)}


def trace_ancestors(parents, node):
    visited = {}
    while node in parents and node not in visited:
        visited[node] = True
        node = parents[node]
    return list(visited), (
        "cycle" if node in visited else "root" if node is None else "dangling"
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    parents = generate_parent_graph(longest_chain=1100)
    expected = []
    for node in sorted(parents):
        path, outcome = trace_ancestors(parents, node)
        chain_fields = (
            [None] * 3 if outcome == "cycle" else [path[-1], len(path) - 1, path[::-1]]
        )
        expected.append((node, outcome, *chain_fields))
    nodes_df = create_df(spark, "id long, up long", parents.items())
    result_df = resolve_chains(nodes_df, "id", "up", label=F.col("id"))
    assert (
        collect_sorted(result_df, "id", "outcome", "root_id", "depth", "path")
        == expected
    )


def test_ancestors_are_not_duplicated_in_cycles(spark):
    parents = generate_parent_graph(longest_chain=130)
    expected = sorted(
        (node, ancestor)
        for node in parents
        for ancestor in trace_ancestors(parents, node)[0]
    )
    nodes_df = create_df(spark, "id long, up long", parents.items())
    assert collect_sorted(ancestors(nodes_df, "id", "up")) == expected


def test_connected_components_with_long_paths_and_hubs(spark):
    rng = Random(5)
    keys = rng.sample(range(10_000), 900)
    values = [[f"path {i}", f"path {i + 1}"] for i in range(300)]
    values += [["hub"]] * 300 + [[]] * 10
    values += [[f"few {rng.randrange(500)}" for _ in range(2)] for _ in range(290)]

    components = {key: {key} for key in keys}
    first_key_by_value = {}
    for key, record_values in zip(keys, values, strict=True):
        for value in record_values:
            merged = (
                components[key] | components[first_key_by_value.setdefault(value, key)]
            )
            components |= dict.fromkeys(merged, merged)
    records_df = create_df(
        spark, "id long, held array<string>", zip(keys, values, strict=True)
    )
    actual = collect_sorted(
        with_cluster_id(records_df, "id", "held"), "id", "cluster_id"
    )
    assert actual == sorted((key, min(components[key])) for key in keys)


@pytest.mark.parametrize("seed", [1, 2])
def test_coverage_conflicts_match_brute_force(spark, seed):
    rng = Random(seed)
    coverages = []
    for car, size in enumerate([400, 60, 30, 30, 12, 12, *[2, 3, 5] * 30]):
        # The lowest counsel IDs mostly renew one origin, whose conflict search must skip them all.
        hot_origin_id = rng.randrange(min(size, 12))
        for counsel_id in range(size):
            weighted_origins = [hot_origin_id] * (9 if counsel_id < 20 else 1)
            origin_id = rng.choice([None, rng.randrange(size), *weighted_origins])
            start = date(2024, 1, 1) + timedelta(rng.randrange(rng.choice([5, 300])))
            end = start + timedelta(rng.choice([1, 2, 64, 365]))
            coverages.append((str(car), counsel_id, origin_id, start, end))

    expected = []
    for car, counsel_id, origin_id, start, end in coverages:
        conflicting_ids = [
            other_id
            for other_car, other_id, other_origin_id, other_start, other_end in coverages
            if other_car == car and other_start < end and start < other_end
            if other_id not in (counsel_id, origin_id) and other_origin_id != counsel_id
        ]
        if conflicting_ids:
            expected.append(
                (car, counsel_id, len(conflicting_ids), min(conflicting_ids))
            )
    assert collect_sorted(
        find_coverage_conflicts(create_df(spark, COVERAGE_SCHEMA, coverages))
    ) == sorted(expected)


def test_first_conflict_is_found_after_skipping_allowed_overlaps(spark):
    origins = {0: 4, 1: 4, 2: 4, 3: 4, 4: 5, 5: 5, 6: 5, 7: None}
    period = (date(2024, 1, 1), date(2025, 1, 1))
    coverages_df = create_df(
        spark, COVERAGE_SCHEMA, [("car", *link, *period) for link in origins.items()]
    )
    assert ("car", 4, 2, 6) in collect_sorted(find_coverage_conflicts(coverages_df))

"""Compare approximate aggregations with exact results."""

from __future__ import annotations

import math

import pytest

from leadledger.definitions import expand_references
from leadledger.plans.analytics.leads import approx_distinct_customers
from leadledger.plans.analytics.revenue import approx_premium_quantiles
from leadledger.plans.quality.integrity import approx_column_profile
from leadledger.sources.catalog import SOURCE_TABLES
from tests.building import write_tables
from tests.comparing import connect, sort_rows, collect_sorted
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def source(request, supplied, tmp_path_factory):
    if request.param == "supplied":
        return str(supplied / "sf0.1")
    tables = generate_edge_case_tables(seed=4) if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def run_exact_query(source, sql):
    with connect(source) as conn:
        return sort_rows(conn.sql(expand_references(sql)).fetchall())


def assert_last_column_is_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[-1] == pytest.approx(expected_row[-1], rel=0.03), actual_row


def test_column_profile(spark, source):
    sql = " UNION ALL ".join(
        f"""SELECT '{spec.name}', '{column}', count(*), count(*) - count(t.{column}),
                   count(DISTINCT t.{column}) FROM {spec.name} t"""
        for spec in SOURCE_TABLES
        for column in spec.columns
    )
    assert_last_column_is_close(
        collect_sorted(approx_column_profile(spark, source)),
        run_exact_query(source, sql),
    )


def test_distinct_customers(spark, source):
    sql = """
        SELECT channel, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'all'])
                            AS period
              FROM ${counsel_facts} WHERE live)
        GROUP BY ALL"""
    actual = collect_sorted(approx_distinct_customers(spark, source))
    assert_last_column_is_close(actual, run_exact_query(source, sql))


def test_premium_quantiles(spark, source):
    sql = """
        SELECT new_insurer, vehicle_type, list(premium ORDER BY premium) FROM ${vehicle_facts}
        WHERE is_contract AND vehicle_live AND premium IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted(approx_premium_quantiles(spark, source))
    for row, (*group_key, premiums) in zip(
        actual, run_exact_query(source, sql), strict=True
    ):
        count = len(premiums)
        assert row[:5] == (*group_key, count, premiums[0], premiums[-1])
        for probability, estimate in zip([0.5, 0.9, 0.99], row[5:], strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                estimate
                in premiums[min_rank - 1 : math.ceil((probability + 0.01) * count)]
            )

"""Test query plans for column pruning, predicate pushdown, shuffle counts and skew handling."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.codes import PENDING
from leadledger.config import Period, Policy
from leadledger.functions.times import interval_literal, timestamp_ntz_literal
from leadledger.operators import sequences
from leadledger.operators.activity import with_prior_activity
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.frames import with_group_totals
from leadledger.operators.lifecycle import transform_status_histories, contracts
from leadledger.operators.population import with_parties
from leadledger.operators.sequences import runs, with_neighbours, with_running_total
from leadledger.operators.versions import with_validity
from leadledger.plans.analytics import leads, partners, quotes
from leadledger.plans.quality.consistency import check_status_history
from leadledger.plans.reports.cancellations import cancellation_report
from leadledger.plans.reports.contracts import contract_download
from leadledger.plans.reports.eligibility import contract_eligibility_report
from leadledger.plans.reports.members import member_report
from leadledger.plans.warehouse.analyst_tables import contract_fact_table
from leadledger.sources.tables import Tables
from tests.building import at, write_tables
from tests.comparing import collect_sorted

HOT_KEY_ROW_COUNT = 120_000


@pytest.fixture
def source(supplied):
    return str(supplied / "sf0.01")


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster-scale data by disabling auto-broadcast and lowering AQE size thresholds."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "report", [member_report, contract_eligibility_report, cancellation_report]
)
def test_reports_avoid_costly_operators_and_prune_columns(
    spark, source, like_a_cluster, report
):
    plan = get_final_plan(report(spark, source))
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)
    log_scans = re.findall(
        r"FileScan parquet \[([^\]]*new_counsel_status[^\]]*)\]", plan
    )
    assert [re.sub(r"#\w+", "", scan) for scan in log_scans] == [
        "counsel_id,new_counsel_status,created_at"
    ]


def test_deal_counts_by_timestamp_and_hour_share_one_shuffle(
    spark, source, like_a_cluster
):
    plan = get_final_plan(contract_eligibility_report(spark, source))
    assert len(re.findall(r"- Exchange ", plan)) <= 17


def test_period_reports_prune_fact_table_partitions(spark, source, out, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    contract_fact_table(spark, source, out_dir=out)
    facts = f"{out}/contract_facts"
    period = Period(datetime(2025, 3, 10), datetime(2025, 4, 20))
    for report in (contract_eligibility_report, contract_download):
        expected = collect_sorted(report(spark, source, period=period))
        assert expected
        assert (
            collect_sorted(report(spark, source, period=period, facts=facts))
            == expected
        )

    plan = get_final_plan(
        contract_eligibility_report(spark, source, period=period, facts=facts)
    )
    assert "new_counsel_status" not in plan
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2025-01-01[^\]]*<= 2025-04-01", plan
    )
    with pytest.raises(ValueError, match="without a status history"):
        contract_download(spark, source, facts=facts, policy=Policy(require_log=False))


def test_filters_are_pushed_down_to_file_scans(spark, source, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(cancellation_report(spark, source))
    pushed_filters = "".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert "EqualTo(new_counsel_status,JOIN_CANCELLED)" in pushed_filters
    assert "EqualTo(counsel_status,JOIN_CANCELLED)" in pushed_filters
    assert pushed_filters.count("Not(EqualNullSafe(is_deleted,true))") == 3


@pytest.mark.parametrize(
    "job",
    [quotes.quote_amounts, quotes.insurer_quote_ranking, quotes.quote_vs_contract],
)
def test_each_estimate_is_parsed_once(spark, source, job):
    assert get_final_plan(job(spark, source)).count("from_json") == 1


def test_top_members_limit_is_applied_before_shuffle(spark, source):
    plan = get_final_plan(partners.top_members_by_month(spark, source))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.fixture
def short_histories(tmp_path, monkeypatch):
    """Write 4,000 counsels with five log rows each, all duplicated (20x ``ROWS_PER_TASK``)."""
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 2_000)
    log_rows = [
        {"log_id": i, "counsel_id": i // 5, "new_counsel_status": "ABCDE"[i % 5]}
        for i in range(20_000)
    ]
    counsels = [
        {"counsel_id": counsel_id, "counsel_status": "E"} for counsel_id in range(4_000)
    ]
    return write_tables(
        tmp_path, counsel_application=counsels, counsel_status_log=log_rows * 2
    )


@pytest.mark.parametrize("step", [runs, with_neighbours])
def test_partition_size_stays_bounded_for_large_logs(spark, short_histories, step):
    log_df = Tables.from_folder(spark, short_histories)["counsel_status_log"]
    result = transform_status_histories(log_df, step, "new_counsel_status")
    partition_ids = result.select(
        F.spark_partition_id().alias("task"), F.hash("*")
    ).toPandas()["task"]
    assert len(partition_ids) == 20_000
    assert partition_ids.value_counts().max() < 1_500


def test_status_dwell_times_sorts_once_without_broadcast(spark, short_histories):
    with patch.object(leads, "materialize", wraps=leads.materialize) as materialize_spy:
        dwell_times_df = leads.status_dwell_times(spark, short_histories)
    actual = collect_sorted(dwell_times_df, "status", "closed_stays", "open_stays")
    assert actual == [*((status, 4_000, 0) for status in "ABCD"), ("E", 0, 4_000)]
    plan = get_final_plan(materialize_spy.call_args.args[0])
    assert not re.search("Broadcast|HashAggregate.*log_id", plan)
    assert len(re.findall(r"Sort \[.*log_id", plan)) == 1


def test_status_history_check_sorts_once_without_broadcast(spark, short_histories):
    violations_df = check_status_history(spark, short_histories)
    assert collect_sorted(violations_df) == [
        (c, "E", "E", True, 5, 4, 5 * c + 1) for c in range(4_000)
    ]
    plan = get_final_plan(violations_df)
    assert not re.search("Broadcast|HashAggregate.*log_id", plan)
    assert len(re.findall(r"Sort \[.*log_id", plan)) == 1
    assert len(re.findall(r"- Exchange ", plan)) == 2


def make_history_transform(step):
    return lambda rows, _: transform_status_histories(rows, step, "status")


def as_contracts(rows):
    return rows.withColumns({"counsel_id": F.col("id"), "deal_at": F.col("created_at")})


def as_vehicles_of_contracts(rows, tables):
    counsels = tables["counsel_application"].withColumns(
        {"counsel_status": F.lit(PENDING), "is_deleted": F.lit(False)}
    )
    extra_vehicles = rows.select("counsel_id", F.col("id").alias("counsel_vehicle_id"))
    vehicles = tables["counsel_vehicle"].unionByName(
        extra_vehicles, allowMissingColumns=True
    )
    return with_active_vehicles(
        contracts(counsels, tables["counsel_status_log"]), vehicles
    )


TRANSFORMS = {
    "activity": lambda rows, _: with_prior_activity(as_contracts(rows)),
    "group totals": lambda rows, _: with_group_totals(
        rows, "user_id", "id", {"size": (F.sum, F.lit(1))}
    ),
    "neighbours": make_history_transform(with_neighbours),
    "parties": lambda rows, tables: with_parties(as_contracts(rows), tables),
    "running total": lambda rows, _: with_running_total(
        rows, "total", "id", ["user_id"], ["id"], F.shiftright("id", 8)
    ),
    "runs": make_history_transform(runs),
    "validity": lambda rows, _: with_validity(
        rows.withColumn("valid_from", F.col("created_at")), "counsel_id"
    ),
    "vehicles": as_vehicles_of_contracts,
}


@pytest.mark.parametrize(
    ("step", "seconds_apart"),
    [
        *((step, 30) for step in TRANSFORMS),
        ("activity", 0),
        ("neighbours", 0),
        ("runs", 0),
    ],
)
@pytest.mark.usefixtures("like_a_cluster")
def test_hot_key_is_split_across_partitions(spark, source, step, seconds_apart):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).otherwise(F.pmod(F.xxhash64(row_id), 3_000))
    skewed_df = spark.range(HOT_KEY_ROW_COUNT, numPartitions=16).withColumns(
        {
            **dict.fromkeys(
                ["counsel_id", "user_id", "customer_id", "counsel_manager_id"], key
            ),
            "log_id": row_id,
            "status": row_id % 2,
            "created_at": timestamp_ntz_literal(at("01-01"))
            + interval_literal(timedelta(0, seconds_apart)) * row_id,
        }
    )
    result = TRANSFORMS[step](skewed_df, Tables.from_folder(spark, source))
    partition_ids = result.select(
        F.spark_partition_id().alias("task"), F.hash("*")
    ).toPandas()["task"]
    assert len(partition_ids) > HOT_KEY_ROW_COUNT * 0.6
    assert partition_ids.value_counts().max() < HOT_KEY_ROW_COUNT / 10

"""Compare streaming jobs to Python reference results with unordered rows, duplicates and crashes."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from leadledger.config import TriggerConfig
from leadledger.definitions import load_definition
from leadledger.plans.warehouse.counsel_changes import (
    CounselStore,
    conform_counsel_extract,
)
from leadledger.sources.catalog import LEDGER, SPECS
from leadledger.sources.store import StoredTable
from leadledger.streaming import jobs
from leadledger.streaming.runner import read_landing_stream
from leadledger.streaming.standings import track_ad_balances
from tests.building import at, stopping_before_publishing, write_rows, write_tables
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted
from tests.odd_tables import generate_edge_case_tables

EDGE_CASE_ROWS = generate_edge_case_tables(seed=3)
LOG = "counsel_status_log"
VEHICLES = "comparison_request_vehicle"
ESTIMATES = "comparison_estimate"
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def distinct(table):
    """Return a table's rows deduplicated by key and sorted by ``created_at``, then key."""
    key = SPECS[table].key
    rows = {row[key]: row for row in EDGE_CASE_ROWS[table]}.values()
    return sorted(rows, key=lambda row: (row["created_at"], row[key]))


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def get_matching_timestamps(rows, **filters):
    return [row["created_at"] for row in rows if filters.items() <= row.items()]


@pytest.fixture
def eventful_run(spark, tmp_path, out):
    """Return a runner that processes one file, crashes on a second, then adds a third and resumes."""

    def run_with_recovery(job, tables, crash_at, **options):
        def write_and_run(part):
            for table in tables:
                write_rows(
                    tmp_path / table / f"{part}.parquet",
                    table,
                    EDGE_CASE_ROWS[table][part::3],
                )
            return job(
                spark, str(tmp_path), pace=ONE_FILE_PER_BATCH, out_dir=out, **options
            )

        write_and_run(0)
        with stopping_before_publishing(crash_at):
            write_and_run(1)
        return collect_sorted(write_and_run(2))

    return run_with_recovery


def test_status_log_ingest(eventful_run):
    expected = [(*row.values(), row["created_at"].date()) for row in distinct(LOG)]
    assert eventful_run(jobs.stream_status_log_ingest, [LOG], LOG) == sort_rows(
        expected
    )


def test_counsel_upsert(spark, tmp_path, out, eventful_run):
    source = write_tables(tmp_path / "source", **EDGE_CASE_ROWS)
    eventful_run(
        jobs.stream_counsel_upsert,
        ["counsel_extract"],
        "counsel_application",
        start_from=source,
    )
    store = CounselStore(spark, out)
    assert_matches_sql(store.read(), load_definition("incremental_upsert"), source)
    invalid_df = conform_counsel_extract(spark, source).filter("NOT is_valid")
    assert collect_sorted(store.quarantine.read(), "extract_id") == collect_sorted(
        invalid_df, "extract_id"
    )


def test_status_milestones(eventful_run):
    expected = [
        (
            counsel_id,
            min(
                get_matching_timestamps(rows, new_counsel_status="ACCUMULATE_PENDING"),
                default=None,
            ),
            max(
                get_matching_timestamps(rows, new_counsel_status="JOIN_CANCELLED"),
                default=None,
            ),
            rows[-1]["new_counsel_status"],
            rows[-1]["created_at"],
        )
        for counsel_id, rows in group_rows(
            distinct(LOG), lambda row: row["counsel_id"]
        ).items()
    ]
    actual = eventful_run(jobs.stream_status_milestones, [LOG], "status_milestones")
    assert actual == sort_rows(expected)


def test_ad_balances(eventful_run):
    completed_rows = [
        row for row in EDGE_CASE_ROWS[LEDGER.name] if row["status"] == "COMPLETED"
    ]
    expected = []
    for user_id, rows in group_rows(completed_rows, lambda row: row["user_id"]).items():
        latest = max(rows, key=lambda row: row["id"])
        ad_spend = sum(row["amount"] or 0 for row in rows if row["type"] == "WITHDRAW")
        expected.append(
            (
                user_id,
                len(rows),
                latest["id"],
                latest["remaining_amount"] or 0,
                ad_spend,
            )
        )
    assert eventful_run(
        jobs.stream_ad_balances, [LEDGER.name], "ad_balances"
    ) == sorted(expected)


@pytest.mark.parametrize("crash_at", ["arrived_rows", "daily_status_counts"])
def test_daily_status_counts(eventful_run, crash_at):
    changes = [row for row in distinct(LOG) if row["log_type"] == "STATUS_CHANGE"]
    groups = group_rows(
        changes, lambda row: (row["created_at"].date(), row["new_counsel_status"])
    )
    expected = [
        (
            *key,
            len(rows),
            min(get_matching_timestamps(rows)),
            max(get_matching_timestamps(rows)),
        )
        for key, rows in groups.items()
    ]
    assert eventful_run(jobs.stream_daily_status_counts, [LOG], crash_at) == sort_rows(
        expected
    )


def test_manager_sessions(eventful_run):
    expected = []
    for manager_id, rows in group_rows(
        distinct(LOG), lambda row: row["manager_id"]
    ).items():
        sessions = [rows[:1]]
        for row in rows[1:]:
            if row["created_at"] - sessions[-1][-1]["created_at"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(row)
        expected += [
            (
                manager_id,
                min(get_matching_timestamps(s)),
                max(get_matching_timestamps(s)),
                len(s),
                len(get_matching_timestamps(s, log_type="STATUS_CHANGE")),
            )
            for s in sessions
        ]
    assert eventful_run(
        jobs.stream_manager_sessions, [LOG], "manager_sessions"
    ) == sorted(expected)


@pytest.mark.parametrize("crash_at", ["arrived_rows", "quote_deadlines"])
def test_quote_deadlines(eventful_run, crash_at):
    estimates = group_rows(distinct(ESTIMATES), lambda row: row["request_vehicle_id"])
    expected = []
    for row in distinct(VEHICLES):
        vehicle_id, requested_at = row["request_vehicle_id"], row["created_at"]
        timely_timestamps = [
            t
            for t in get_matching_timestamps(estimates[vehicle_id])
            if requested_at <= t <= requested_at + timedelta(hours=4)
        ]
        expected.append(
            (
                vehicle_id,
                requested_at,
                len(timely_timestamps),
                min(timely_timestamps, default=None),
                not timely_timestamps,
            )
        )
    assert not all(row[-1] for row in expected)
    actual = eventful_run(jobs.stream_quote_deadlines, [VEHICLES, ESTIMATES], crash_at)
    assert actual == sorted(expected)


def test_late_event_merges_sessions_and_replay_is_idempotent(spark, tmp_path, out):
    def write_and_run(name, *events):
        rows = [
            {"log_id": log_id, "manager_id": 1, "created_at": at(ts)}
            for log_id, ts in events
        ]
        write_rows(tmp_path / LOG / f"{name}.parquet", LOG, rows)
        return collect_sorted(
            jobs.stream_manager_sessions(spark, str(tmp_path), out_dir=out)
        )

    assert len(write_and_run("first", (1, "01-31 23:30"), (2, "02-01 00:30"))) == 2
    merged_sessions = [(1, at("01-31 23:30"), at("02-01 00:30"), 3, 0)]
    assert write_and_run("late", (3, "02-01 00:00")) == merged_sessions

    # Simulate a crash after the table writes but before Spark commits the batch to the checkpoint.
    for commit_file in (tmp_path / "out/manager_sessions/_stream/commits").glob("*1*"):
        commit_file.unlink()
    assert write_and_run("copy", (1, "01-31 23:30")) == merged_sessions

    new_session = (1, at("02-01 01:00:01"), at("02-01 01:00:01"), 1, 0)
    assert write_and_run("apart", (4, "02-01 01:00:01")) == [
        *merged_sessions,
        new_session,
    ]
    assert collect_sorted(
        StoredTable(spark, f"{out}/manager_sessions").read_last_write()
    ) == [new_session]


def test_quote_join_handles_either_arrival_order_across_month_boundary(
    spark, tmp_path, out
):
    def write_and_run(name, vehicle_ids, estimates):
        request_rows = [
            {"request_vehicle_id": v, "created_at": at("01-31 22:00")}
            for v in vehicle_ids
        ]
        estimate_rows = [
            {
                "estimate_id": estimate_id,
                "request_vehicle_id": vehicle_id,
                "created_at": at(ts),
            }
            for estimate_id, vehicle_id, ts in estimates
        ]
        write_rows(tmp_path / VEHICLES / f"{name}.parquet", VEHICLES, request_rows)
        write_rows(tmp_path / ESTIMATES / f"{name}.parquet", ESTIMATES, estimate_rows)
        deadlines_df = jobs.stream_quote_deadlines(spark, str(tmp_path), out_dir=out)
        return collect_sorted(deadlines_df, "request_vehicle_id", "timely_count")

    assert write_and_run("empty", [], []) == []
    at_deadline = "02-01 02:00"
    after_deadline = "02-01 02:00:00.000001"
    assert write_and_run(
        "first", [1], [(1, 2, at_deadline), (2, 1, after_deadline)]
    ) == [(1, 0)]
    assert write_and_run("vehicle", [2], []) == [(1, 0), (2, 1)]
    assert write_and_run("estimate", [], [(3, 1, at_deadline)]) == [(1, 1), (2, 1)]
    assert write_and_run("early", [], [(4, 1, "01-31 21:00")]) == [(1, 1), (2, 1)]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    def ingest_entry(entry_id, balance):
        row = {
            "id": entry_id,
            "user_id": 1,
            "status": "COMPLETED",
            "type": "WITHDRAW",
            "amount": 5,
        }
        write_rows(
            tmp_path / "draft.parquet",
            LEDGER.name,
            [row | {"remaining_amount": balance}],
        )
        (tmp_path / "draft.parquet").rename(
            tmp_path / LEDGER.name / f"{entry_id}.parquet"
        )
        query.processAllAvailable()
        return collect_sorted(table.read(), "ad_balance", "ad_spend")

    (tmp_path / LEDGER.name).mkdir()
    table = StoredTable(spark, tmp_path / "balances")
    query = track_ad_balances(
        read_landing_stream(spark, LEDGER, str(tmp_path)),
        table,
        TriggerConfig(every="1 second"),
    )
    try:
        assert ingest_entry(entry_id=2, balance=90) == [(90, 5)]
        assert ingest_entry(entry_id=1, balance=95) == [(90, 10)]
    finally:
        query.stop()

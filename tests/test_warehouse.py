"""Test warehouse load outputs, idempotency and failure recovery without data loss or duplicates."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadledger.cli import discover_jobs
from leadledger.codes import PENDING
from leadledger.definitions import load_definition
from leadledger.functions.masking import MASKS
from leadledger.plans.quality.integrity import (
    check_column_domains,
    check_foreign_keys,
    check_primary_keys,
)
from leadledger.plans.reports.decisions import reviewer_decision_merge
from leadledger.plans.reports.eligibility import contract_eligibility_report
from leadledger.plans.reports.members import member_report
from leadledger.plans.warehouse import analyst_tables
from leadledger.plans.warehouse.change_feed import eligibility_change_feed
from leadledger.plans.warehouse.counsel_changes import (
    CounselStore,
    conform_counsel_extract,
    incremental_upsert,
)
from leadledger.plans.warehouse.history import counsel_version_history
from leadledger.plans.warehouse.increments import (
    incremental_append,
    incremental_change_capture,
    incremental_sync,
)
from leadledger.plans.warehouse.initial_load import warehouse_initial_load
from leadledger.plans.warehouse.refresh import daily_report_refresh
from leadledger.sources import catalog
from leadledger.sources.appending import high_water_mark
from leadledger.sources.store import StoredTable
from leadledger.sources.tables import Tables
from tests.brokerage import build_worked_example
from tests.building import at, create_df, stopping_before_publishing, write_tables
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted
from tests.odd_tables import generate_edge_case_tables

EDGE_CASE_ROWS = generate_edge_case_tables(seed=2)
PASSED = "조건 충족"
FAILED = "조건 미충족"
TO_REVIEW = "확인 필요"


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


def filter_source_table(spark, source_dir, table_name, condition):
    tables = Tables.from_folder(spark, source_dir)
    return tables.replacing(**{table_name: tables[table_name].filter(condition)})


def write_dump(
    dump_dir: Path, table_name: str, columns: list[str], rows: list[dict]
) -> None:
    """Write a table as CSV in the operational database's export format."""

    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    lines = [
        columns,
        *([format_field(row.get(column)) for column in columns] for row in rows),
    ]
    (dump_dir / table_name).mkdir(parents=True, exist_ok=True)
    content = "".join(",".join(line) + "\n" for line in lines)
    (dump_dir / table_name / "dump.csv").write_text(content, "utf-8")


def test_initial_load_matches_source_and_supports_incremental_loads(
    spark, odd, tmp_path, out
):
    for spec in catalog.SOURCE_TABLES:
        write_dump(tmp_path, spec.name, sorted(spec.columns), EDGE_CASE_ROWS[spec.name])
    warehouse_initial_load(
        spark, str(tmp_path), specs=[catalog.STATUS_LOG], out_dir=out
    )
    control_totals = warehouse_initial_load(spark, str(tmp_path), out_dir=out)

    parquet_df = spark.read.parquet(f"{out}/counsel_status_log")
    assert parquet_df.count() == len(EDGE_CASE_ROWS["counsel_status_log"])

    warehouse = Tables.from_folder(spark, out)
    expected = []
    for spec in catalog.SOURCE_TABLES:
        rows = EDGE_CASE_ROWS[spec.name]
        assert collect_sorted(warehouse[spec.name]) == sort_rows(
            row.values() for row in rows
        )
        for field in spec.fields:
            values = [row[field.name] for row in rows if row[field.name] is not None]
            is_temporal = field.type in (catalog.DATE, catalog.TIME)
            expected.append(
                (spec.name, field.name, len(rows), len(rows) - len(values))
                + (sum(map(len, values)) if field.type == catalog.TEXT else None,)
                + (sum(values) if field.type == catalog.BOOLEAN else None,)
                + (datetime.fromisoformat(str(max(values))) if is_temporal else None,)
            )
    assert collect_sorted(control_totals) == sort_rows(expected)

    assert_matches_sql(member_report(spark, out), load_definition("member_report"), odd)
    for load in (incremental_upsert, incremental_append):
        load(spark, odd, out_dir=out)
    assert_matches_sql(
        CounselStore(spark, out).read(), load_definition("incremental_upsert"), odd
    )
    log_df = Tables.from_folder(spark, out)["counsel_status_log"]
    assert log_df.count() == len(EDGE_CASE_ROWS["counsel_status_log"])


def test_initial_load_accepts_older_schema_and_rejects_invalid_dumps(
    spark, tmp_path, out
):
    def load_dump(columns, row):
        write_dump(tmp_path, "users", columns, [row])
        warehouse_initial_load(
            spark, str(tmp_path), specs=[catalog.MEMBERS], out_dir=out
        )

    legacy_columns = catalog.MEMBERS.columns[:-1]
    load_dump(
        legacy_columns, {"id": 1, "is_deleted": True, "join_at": "0000-00-00 00:00:00"}
    )
    with pytest.raises(ValueError, match="lack the column user_id"):
        load_dump(["id"], {"id": 2})
    with pytest.raises(Exception, match="users row 3 has unreadable is_deleted"):
        load_dump(legacy_columns, {"id": 3, "is_deleted": "maybe"})
    members_df = Tables.from_folder(spark, out)["users"]
    actual = collect_sorted(
        members_df, "id", "is_deleted", "join_at", "is_performance_exclude"
    )
    assert actual == [(1, True, None, None)]


def test_valid_rows_are_staged_and_invalid_rows_quarantined_unchanged(spark, odd, out):
    conform_counsel_extract(spark, odd, out_dir=out)
    rerun_df = conform_counsel_extract(spark, odd, out_dir=out)
    errors_by_id = dict(collect_sorted(rerun_df, "extract_id", "bad_columns"))
    raw_rows = collect_sorted(Tables.from_folder(spark, odd)["counsel_extract"])
    invalid_rows = [
        (*row, errors_by_id[row[0]]) for row in raw_rows if errors_by_id[row[0]]
    ]
    assert (
        invalid_rows
        and collect_sorted(CounselStore(spark, out).quarantine.read()) == invalid_rows
    )

    staged_df = spark.read.parquet(f"{out}/counsel_staging")
    assert staged_df.select(*catalog.COUNSELS.columns).schema == catalog.COUNSELS.schema
    assert collect_sorted(staged_df, "extract_id") == [
        row[:1] for row in raw_rows if not errors_by_id[row[0]]
    ]


def test_upsert_resumes_after_failure_and_skips_applied_batches(spark, odd, out):
    store = CounselStore(spark, out)
    with stopping_before_publishing("counsel_application", after=2):
        incremental_upsert(spark, odd, out_dir=out)
    first_batch = filter_source_table(
        spark, odd, "counsel_extract", "batch_date = '2026-01-02'"
    )
    assert store.table.notes()["last_batch"] == "2026-01-02"
    assert collect_sorted(store.read()) == collect_sorted(
        incremental_upsert(spark, first_batch)
    )

    merged_df = incremental_upsert(spark, odd, out_dir=out)
    assert_matches_sql(merged_df, load_definition("incremental_upsert"), odd)
    validated_rows = conform_counsel_extract(spark, odd).collect()
    assert store.quarantine.read().count() == sum(
        not row.is_valid for row in validated_rows
    )
    change_times = [
        row.updated_at or row.created_at for row in validated_rows if row.is_valid
    ]
    assert high_water_mark(store.table) == max(change_times)

    committed_version = store.table.version()
    incremental_upsert(spark, odd, out_dir=out)
    assert store.table.version() == committed_version


@pytest.mark.parametrize("load", [incremental_upsert, counsel_version_history])
def test_late_partial_and_replayed_batches_produce_same_table(spark, odd, out, load):
    partial_batch_filter = "batch_date = '2026-01-04' AND extract_id > 99"
    partial_source = filter_source_table(
        spark, odd, "counsel_extract", partial_batch_filter
    )
    load(spark, partial_source, out_dir=out)
    load(spark, odd, out_dir=out)
    assert_matches_sql(
        load(spark, partial_source, out_dir=out), load_definition(load.__name__), odd
    )


def test_append_is_idempotent_across_failures_and_overlapping_loads(spark, odd, out):
    initial_source = filter_source_table(
        spark, odd, "counsel_status_log", "year(created_at) < 2025"
    )
    incremental_append(spark, initial_source, out_dir=out)
    with stopping_before_publishing("counsel_status_log"):
        incremental_append(spark, odd, out_dir=out)
    for _ in range(2):
        incremental_append(spark, odd, out_dir=out)

    for spec in (catalog.STATUS_LOG, catalog.REQUEST_VEHICLES, catalog.ESTIMATES):
        table, rows = (
            StoredTable(spark, f"{out}/{spec.name}"),
            EDGE_CASE_ROWS[spec.name],
        )
        distinct_rows = {tuple(row.values()) for row in rows}
        assert collect_sorted(table.read(), *spec.columns) == sort_rows(distinct_rows)
        assert table.read_last_write().isEmpty()
        assert high_water_mark(table) == max(row["created_at"] for row in rows)


def test_append_skips_late_rows_only_outside_configured_lookback(spark, tmp_path, out):
    def append_and_count(rows, **options):
        source_dir = write_tables(tmp_path / str(len(rows)), counsel_status_log=rows)
        totals_df = incremental_append(
            spark, source_dir, specs=[catalog.STATUS_LOG], out_dir=out, **options
        )
        return sum(row.row_count for row in totals_df.collect())

    days = ["03-01", "03-01", "02-20", "01-01"]
    log = [{"log_id": log_id, "created_at": at(day)} for log_id, day in enumerate(days)]
    assert append_and_count(log[:1]) == 1
    assert (
        append_and_count(log, late_days=0),
        append_and_count(log, late_days=10),
        append_and_count(log),
    ) == (2, 3, 4)


def test_change_capture_commits_high_water_mark_atomically_with_rows(
    spark, tmp_path, out
):
    members = [
        {"id": 1, "created_at": at("01-01")},
        {"id": 2, "created_at": at("01-01"), "update_at": at("02-01")},
        {"id": 3, "created_at": at("02-02")},
        {
            "id": 4,
            "created_at": at("02-02"),
            "update_at": at("02-03"),
            "is_deleted": True,
        },
    ]
    source_dir = write_tables(tmp_path, users=members, manager=[{"id": 1}])
    specs = [catalog.MEMBERS, catalog.MANAGERS]
    options = {"specs": specs, "first_mark": at("02-01"), "out_dir": out}
    changes_table = StoredTable(spark, f"{out}/users_changes")

    with stopping_before_publishing("users_changes"):
        incremental_change_capture(spark, source_dir, **options)
    assert high_water_mark(changes_table) is None
    changes_df = incremental_change_capture(spark, source_dir, **options)
    change_kinds = dict(collect_sorted(changes_df, "row_id", "change_kind"))
    assert change_kinds == {2: "update", 3: "insert", 4: "delete"}
    assert changes_table.read().columns == catalog.MEMBERS.columns
    assert high_water_mark(changes_table) == at("02-03")
    assert high_water_mark(StoredTable(spark, f"{out}/manager_changes")) == at("02-01")
    assert collect_sorted(
        incremental_change_capture(spark, source_dir, **options), "row_id"
    ) == [(4,)]
    assert collect_sorted(changes_table.read(), "id") == [(2,), (3,), (4,)]


def test_sync_is_incremental_only_for_tables_with_reliable_keys(spark, tmp_path, out):
    def run_sync(run_name, members):
        source_dir = write_tables(
            tmp_path / run_name, users=members, common_code=[{"code_id": None}] * 2
        )
        specs = [catalog.MEMBERS, catalog.CODES]
        result_df = incremental_sync(spark, source_dir, specs=specs, out_dir=out)
        return collect_sorted(result_df, "table_name", "rows_taken", "row_count")

    unchanged = {"id": 1, "user_name": "idle"}
    updated = {"id": 2, "created_at": at("02-01")}
    run_sync("first", [unchanged, updated | {"user_name": "before"}])
    inserted = {"id": 3, "user_name": "new", "created_at": at("02-01")}
    snapshot = [
        unchanged,
        updated | {"user_name": "after", "update_at": at("02-05")},
        inserted,
    ]
    with stopping_before_publishing("users"):
        run_sync("stopped", snapshot)
    assert run_sync("second", snapshot) == [("common_code", 2, 2), ("users", 2, 3)]
    assert run_sync("third", snapshot) == [("common_code", 2, 2), ("users", 1, 3)]
    stored_df = Tables.from_folder(spark, out)["users"]
    assert collect_sorted(stored_df, "id", "user_name") == [
        (1, "idle"),
        (2, "after"),
        (3, "new"),
    ]


def test_contract_facts_month_partition_is_readable_independently(
    spark, tmp_path, odd, out
):
    analyst_tables.contract_fact_table(spark, odd, out_dir=out)
    example_dir = write_tables(tmp_path, **build_worked_example())
    facts_df = analyst_tables.contract_fact_table(spark, example_dir, out_dir=out)
    assert facts_df.count() == 13
    assert spark.read.parquet(f"{out}/contract_facts").count() == 13
    reader = spark.read.option("basePath", f"{out}/contract_facts")
    january_df = reader.parquet(f"{out}/contract_facts/deal_month=2024-01-01")
    columns = [
        "counsel_id",
        "deal_month",
        "vehicle_count",
        "premium",
        "credited_premium",
    ]
    assert collect_sorted(january_df, *columns) == [
        (101, date(2024, 1, 1), 2, 300, 100)
    ]


def test_masking_changes_only_pii_columns(spark, odd, out):
    actual = collect_sorted(analyst_tables.mask_personal_data(spark, odd, out_dir=out))
    source_tables = Tables.from_folder(spark, odd)
    masked_tables = Tables.from_folder(spark, f"{out}/masked")
    expected, masks_by_value = set(), {}
    for table, columns in analyst_tables.PII_COLUMNS.items():
        assert collect_sorted(masked_tables[table].drop(*columns)) == collect_sorted(
            source_tables[table].drop(*columns)
        )
        for column, mask_type in columns.items():
            key = catalog.SPECS[table].key
            masked_df = source_tables[table].select(
                key, column, MASKS[mask_type](column)
            )
            for row_id, value, masked_value in masked_df.collect():
                assert (
                    masks_by_value.setdefault((column, value), masked_value)
                    == masked_value
                )
                assert not (value and value.strip() and value in masked_value)
                expected.add((table, row_id, column, value is None, masked_value))
    assert actual == sort_rows(expected)
    assert len({(table, column) for table, _, column, _, _ in actual}) == 15


def test_integrity_checks_identify_violating_rows(spark, tmp_path, out):
    grant = {"id": 1, "manager_id": 1, "permission_id": 8}
    source_dir = write_tables(
        tmp_path,
        manager=[{"id": 1}],
        manager_permission=[grant, grant],
        gift=[{"gift_id": None}, {"gift_id": None, "gift_name": "x"}],
        counsel_application=[{"counsel_id": 5, "gift_id": 7}],
        common_code=[
            {"code_id": 3, "group_code": "x"},
            {"code_id": 3, "common_code": "x"},
        ],
    )
    assert (
        check_primary_keys(
            spark, source_dir, specs=catalog.ALL_TABLES, out_dir=out
        ).count()
        == 14
    )
    assert collect_sorted(spark.read.parquet(f"{out}/key_findings")) == [
        ("common_code", 3, 2, True),
        ("gift", None, 2, False),
        ("manager_permission", 1, 2, False),
    ]
    assert (
        check_foreign_keys(
            spark, source_dir, specs=catalog.ALL_TABLES, out_dir=out
        ).count()
        == 27
    )
    assert collect_sorted(spark.read.parquet(f"{out}/link_findings")) == [
        ("counsel_application", "gift_id", "gift", 5, 7),
        *[("manager_permission", "permission_id", "permission", 1, 8)] * 2,
    ]
    allowed_values = {"common_code": {"code_id": [1, 2]}}
    violations_df = check_column_domains(
        spark, source_dir, allowed_values=allowed_values
    )
    assert collect_sorted(violations_df) == [("common_code", "code_id", "3", 2)]


@pytest.fixture
def changed_example(tmp_path):
    """Write the worked example with an extract that deletes counsel 102 and marks 107 commercial."""
    change = {
        "customer_id": 1,
        "counsel_status": PENDING,
        "updated_at": "2026-01-01 09:00:00",
    }
    commercial_change = change | {"vehicle_usage_code": "COMMERCIAL"}
    extract = [
        change | {"extract_id": 1, "counsel_id": 102, "user_id": 1, "is_deleted": "1"},
        commercial_change | {"extract_id": 2, "counsel_id": 107, "user_id": 2},
        change | {"extract_id": 3, "counsel_id": 101, "is_deleted": "Y"},
        change | {"extract_id": 4, "counsel_id": 200, "user_id": 99},
    ]
    return write_tables(tmp_path, **build_worked_example(), counsel_extract=extract)


@pytest.mark.parametrize(
    "stage", ["counsel_quarantine", "link_findings", "member_report"]
)
def test_daily_refresh_resumes_after_failure_at_any_stage(
    spark, changed_example, out, stage
):
    with stopping_before_publishing(stage):
        daily_report_refresh(spark, changed_example, out_dir=out)
    assert not Path(out, "member_report").exists()
    totals_df = daily_report_refresh(spark, changed_example, out_dir=out)

    assert collect_sorted(
        totals_df.groupBy("report").agg(F.sum("row_count"), F.sum("premium"))
    ) == [
        ("cancellation_report", 1, 1500),
        ("contract_eligibility_report", 7, 4200),
        ("member_report", 3, 6200),
    ]
    assert collect_sorted(CounselStore(spark, out).quarantine.read(), "extract_id") == [
        (3,)
    ]
    orphans_df = spark.read.parquet(f"{out}/link_findings")
    assert collect_sorted(orphans_df, "row_id", "missing_value") == [(200, 99)]


def test_daily_refresh_does_not_publish_on_primary_key_violation(spark, tmp_path, out):
    source_dir = write_tables(tmp_path, counsel_application=[{"counsel_id": 1}] * 2)
    with pytest.raises(ValueError, match="key is broken"):
        daily_report_refresh(spark, source_dir, out_dir=out)
    assert not Path(out, "member_report").exists()


def test_reviewer_decisions_persist_across_refresh(spark, changed_example, out):
    def merge_decisions(*rows):
        base_schema = "decision_id long, counsel_vehicle_id long, decision string, verdict_seen string"
        decisions_df = create_df(
            spark, f"{base_schema}, reviewer_id long, decided_at timestamp_ntz", rows
        )
        tables = Tables.from_folder(spark, changed_example).replacing(
            review_decision=decisions_df
        )
        return reviewer_decision_merge(spark, tables, out_dir=out)

    initial_df = reviewer_decision_merge(spark, changed_example)
    assert set(collect_sorted(initial_df, "decision_state")) == {("undecided",)}
    merge_decisions(
        (1, 1011, "REJECTED", FAILED, 1, at("06-01")),
        (2, 1021, "APPROVED", PASSED, 1, at("06-01")),
        (3, 1031, "APPROVED", TO_REVIEW, 1, at("06-02")),
        (4, 1071, "APPROVED", TO_REVIEW, 1, at("06-01")),
    )
    merge_decisions(
        (5, 1031, "REJECTED", TO_REVIEW, 2, at("06-01")),
        (6, 1012, "ok", FAILED, 1, at("06-01")),
    )
    daily_report_refresh(spark, changed_example, out_dir=out)

    verdicts_df = spark.read.parquet(f"{out}/final_verdicts")
    assert collect_sorted(
        verdicts_df, "counsel_vehicle_id", "final_verdict", "decision_state"
    ) == [
        (1011, FAILED, "confirmed"),
        (1012, FAILED, "undecided"),
        (1021, PASSED, "unlisted"),
        (1031, PASSED, "overridden"),
        (1041, FAILED, "undecided"),
        (1071, PASSED, "outdated"),
        (1081, TO_REVIEW, "undecided"),
        (1121, FAILED, "undecided"),
    ]


@pytest.mark.parametrize(
    "name", ["member_download", "contract_download", "cancellation_download"]
)
def test_download_overwrites_previous_output(spark, odd, changed_example, out, name):
    discover_jobs()[name](spark, odd, out_dir=out)
    latest_df = discover_jobs()[name](spark, changed_example, out_dir=out)
    assert collect_sorted(spark.read.parquet(f"{out}/{name}")) == collect_sorted(
        latest_df
    )
    assert (
        latest_df.count()
        == {"member": 3, "contract": 8, "cancellation": 1}[name.split("_")[0]]
    )


def test_masking_new_columns_leaves_no_plaintext_on_disk(spark, tmp_path, out):
    source_dir = write_tables(tmp_path, users=[{"id": 1, "phone": "000-1234-5678"}])
    for columns in ({"email": "email"}, {"phone": "number"}):
        analyst_tables.mask_personal_data(
            spark, source_dir, personal_columns={"users": columns}, out_dir=out
        )
    parquet_paths = map(str, Path(out, "masked").rglob("*.parquet"))
    assert collect_sorted(spark.read.parquet(*parquet_paths), "phone") == [("***5678",)]


def test_change_feed_matches_diff_of_report_snapshots(spark, odd, out):
    def get_source_as_of(day):
        return filter_source_table(
            spark, odd, "counsel_extract", f"batch_date <= '{day}'"
        )

    def build_report_snapshot(day):
        tables = get_source_as_of(day).replacing(
            counsel_application=incremental_upsert(spark, get_source_as_of(day))
        )
        rows = contract_eligibility_report(spark, tables).collect()
        return {
            (r.counsel_vehicle_id, r.counsel_id): (r.verdict, r.reasons) for r in rows
        }

    days = [date(2026, 1, day) for day in range(1, 5)]
    expected = []
    snapshots = [build_report_snapshot(day) for day in days]
    for day, before, after in zip(days[1:], snapshots, snapshots[1:]):
        for key in {key for key, _ in before.items() ^ after.items()}:
            old = before.get(key, (None, None))
            new = after.get(key, (None, None))
            changed_field = "verdict" if old[0] != new[0] else "reasons"
            change_kind = (
                "entered"
                if key not in before
                else "left" if key not in after else changed_field
            )
            expected.append((day, *key, change_kind, old[0], new[0], old[1], new[1]))

    eligibility_change_feed(spark, get_source_as_of(days[1]), out_dir=out)
    with stopping_before_publishing("eligibility_changes"):
        eligibility_change_feed(spark, odd, out_dir=out)
    for _ in range(2):
        assert collect_sorted(
            eligibility_change_feed(spark, odd, out_dir=out)
        ) == sort_rows(expected)
    assert {row[3] for row in expected} == {"entered", "left", "verdict", "reasons"}
    assert eligibility_change_feed(spark, get_source_as_of(days[0])).isEmpty()

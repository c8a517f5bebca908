"""Test stored tables, CSV and JSON I/O, working directories and input table loading."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest

from leadledger.config import ALL_TIME, COMPLETED_MAPPINGS
from leadledger.plans.reports.export import (
    HEADERS,
    build_current_reports,
    report_export,
)
from leadledger.plans.reports.members import member_report
from leadledger.sources import files, text
from leadledger.sources.appending import append_new_rows
from leadledger.sources.catalog import SPECS
from leadledger.sources.publishing import publish_table
from leadledger.sources.store import VersionedDirectory, StoredTable
from leadledger.sources.tables import Tables
from tests.brokerage import build_worked_example
from tests.building import at, create_df, stopping_before_publishing, write_tables
from tests.comparing import collect_sorted

# Strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    'a"b',
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    ",",
]
EDGE_CASE_STRINGS += ['="010"', "\\N", "null", "가나다", "🚗", "\t", 'a,"b"\n']
EDGE_CASE_STRINGS += ["\0", '"\0', '\0"', '\0\0",']


def numbers(spark, *rows):
    return create_df(spark, "key int, version int, value string", rows)


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(numbers(spark, (1, 1, "old")), notes={"mark": 1}).read()
    table.replace(numbers(spark, (2, 1, "new")))
    assert collect_sorted(table.read()) == [(2, 1, "new")]
    assert table.notes() == {}
    assert collect_sorted(snapshot_df) == [(1, 1, "old")]
    assert collect_sorted(spark.read.parquet(*table.unused_parts())) == [(1, 1, "old")]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    table.append(numbers(spark, (1, 1, "a")), notes={"at": 1})
    with stopping_before_publishing("table"):
        table.append(numbers(spark, (2, 1, "b")), notes={"at": 2})
    assert (collect_sorted(table.read()), table.notes()) == ([(1, 1, "a")], {"at": 1})
    table.append(numbers(spark, (2, 1, "b")), notes={"at": 2})
    assert (collect_sorted(table.read()), table.notes()) == (
        [(1, 1, "a"), (2, 1, "b")],
        {"at": 2},
    )


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    directory = VersionedDirectory(spark, tmp_path)
    with pytest.raises(FileExistsError):
        directory.publish(lambda _: directory.publish(lambda _: None))


def test_automatic_and_manual_compaction_preserve_upsert_precedence(spark, tmp_path):
    table = StoredTable(spark, tmp_path, fold_after=2)
    table.replace(
        numbers(spark, (1, 5, "stored"), (2, None, "stored"), (3, 0, "stored"))
    )
    for write_index in range(7):
        value = f"write {write_index}"
        updates_df = numbers(
            spark, (1, 4, value), (2, 1, value), (4, -write_index, value)
        )
        table.upsert(updates_df, ["key"], ["version"])
        expected = [
            (1, 5, "stored"),
            (2, 1, value),
            (3, 0, "stored"),
            (4, 0, "write 0"),
        ]
        assert collect_sorted(table.read()) == expected
    assert sorted(table.version().parts.values()) == [0, 1, 2, 3]
    assert (
        collect_sorted(spark.read.parquet(table.compact().current_part())) == expected
    )


def test_compaction_preserves_appended_rows_and_partitioning(spark, tmp_path):
    table = StoredTable(spark, tmp_path, fold_after=2)
    rows = [(key, key % 2 or None, "x") for key in range(5)]
    for row in rows:
        assert collect_sorted(
            table.append(numbers(spark, row), "version").read_last_write()
        ) == [row]
    assert collect_sorted(table.read()) == rows
    assert collect_sorted(table.read(partitions="1".__eq__), "key") == [(1,), (3,)]
    assert table.read(partitions="7".__eq__).isEmpty()
    with pytest.raises(ValueError, match="partitioned by"):
        table.append(numbers(spark))


def test_published_directory_contains_only_last_successful_run(spark, out):
    publish_table(numbers(spark, (1, 1, "first")), out, "list")
    publish_table(numbers(spark, (2, 1, "second")), out, "list")
    with stopping_before_publishing("list"):
        publish_table(numbers(spark, (3, 1, "stopped")), out, "list")
    assert collect_sorted(spark.read.parquet(f"{out}/list")) == [(2, 1, "second")]
    assert collect_sorted(spark.read.parquet(f"{out}/_history/list/*-replaced")) == [
        (1, 1, "first")
    ]


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish_table(numbers(spark), str(tmp_path), "mine")


def test_unchanged_rows_skip_merge_and_use_predicate_pushdown(spark, out, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table = StoredTable(spark, out).replace(numbers(spark, (1, 1, "a"), (2, 1, "a")))
    df = table.upsert(numbers(spark, (2, 2, "b")), ["key"]).read().filter("value = 'a'")
    assert collect_sorted(df) == [(1, 1, "a")]
    unchanged_rows_plan = (
        df._jdf.queryExecution().sparkPlan().children().head().toString()
    )
    assert (
        "EqualTo(value,a)" in unchanged_rows_plan
        and "Window" not in unchanged_rows_plan
    )


def test_batch_with_late_duplicate_scans_only_matching_partitions(spark, out):
    rows = [(month, at(f"{month:02d}-15")) for month in range(1, 13)]
    table = StoredTable(spark, out)
    schema = "id int, created_at timestamp_ntz"
    append_new_rows(table, create_df(spark, schema, rows), "id")
    with patch.object(table, "append", wraps=table.append) as append_spy:
        append_new_rows(
            table, create_df(spark, schema, [rows[0], (13, at("12-16"))]), "id"
        )
    scanned_months = {
        path.split("created_month=")[1][:7]
        for path in append_spy.call_args.args[0].inputFiles()
    }
    assert scanned_months == {"2024-01", "2024-12"}
    assert collect_sorted(table.read_last_write(), "id") == [(13,)]


def test_large_json_file_round_trips_across_input_splits(spark, out, configure):
    df = create_df(spark, "id int, value string", enumerate(EDGE_CASE_STRINGS * 100))
    text.write_json_lines(df.coalesce(1), out)
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    loaded_df = text.read_json_lines(spark, out, df.schema)
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert collect_sorted(loaded_df) == collect_sorted(df)


def test_compressed_json_limits_rows_per_file_and_round_trips(spark, out, monkeypatch):
    monkeypatch.setattr(text, "ROWS_PER_GZIP_FILE", 500)
    df = create_df(spark, "id int, value string", enumerate(EDGE_CASE_STRINGS * 100))
    text.write_json_lines(df.coalesce(1), out, compressed=True)
    compressed = [path.read_bytes() for path in Path(out).glob("part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert [content.count(b"\n") for content in decompressed] == [500] * 5
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 4
    loaded_df = text.read_json_lines(spark, out, df.schema)
    assert text.read_json_names(spark, out) == df.columns
    assert collect_sorted(loaded_df) == collect_sorted(df)


def test_csv_round_trip(spark, tmp_path):
    df = create_df(
        spark,
        "a string, id int, b string",
        [(s, i, s) for i, s in enumerate(EDGE_CASE_STRINGS)],
    )
    text.write_spreadsheet_csv(df, str(tmp_path / "csv"), ["고객명", "번호", "a, b"])
    assert collect_sorted(
        text.read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted(df)


def to_export_string(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return "" if value is None else str(value)


def test_export_preserves_row_order_and_writes_korean_headers(
    spark, supplied, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(text, "ROWS_PER_FILE", 10)
    source = str(supplied / "sf0.001")
    out_dir = str(tmp_path / "out")
    report_export(
        spark, write_tables(tmp_path, **build_worked_example()), out_dir=out_dir
    )
    report_export(spark, source, out_dir=out_dir)

    for name, report in build_current_reports(
        spark, source, ALL_TIME, COMPLETED_MAPPINGS
    ).items():
        paths = sorted(Path(out_dir, f"{name}_csv").rglob("*.csv"))
        assert len(paths) > 1
        exported_rows = []
        for path in paths:
            assert path.read_bytes().startswith(b"\xef\xbb\xbf")
            with path.open(encoding="utf-8-sig", newline="") as file:
                header, *data_rows = csv.reader(file)
            assert header == list(HEADERS[name].values())
            exported_rows += data_rows
        assert exported_rows == [
            [to_export_string(value) for value in row] for row in report.collect()
        ]


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(files.CHECKPOINT_DIR_CONF)
    df = files.materialize(spark.range(3), "test")
    assert df.count() == 3
    assert all(
        urlparse(path).path.startswith(checkpoint_dir) for path in df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_mock_session(master):
        session = Mock()
        session.conf.get.return_value = (
            session.sparkContext.getCheckpointDir.return_value
        ) = None
        session.sparkContext.master = master
        return session

    assert files.new_working_dir(make_mock_session("local[8]"), "test").startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=files.CHECKPOINT_DIR_CONF):
        files.new_working_dir(make_mock_session("yarn"), "test")


def test_loads_catalog_tables_with_name_overrides(spark, tmp_path):
    source = write_tables(tmp_path, **build_worked_example())
    session = spark.newSession()
    for name in SPECS:
        df = session.read.parquet(f"{source}/{name}.parquet")
        view_name = "PARTNERS" if name == "users" else name.upper()
        df.toDF(*map(str.upper, df.columns)).createTempView(view_name)
    tables = Tables.from_catalog(session, names={"users": "partners"})
    assert (
        member_report(session, tables).collect()
        == member_report(spark, source).collect()
    )

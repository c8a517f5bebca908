"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from leadledger.cli import discover_jobs, main
from tests.brokerage import build_worked_example
from tests.building import write_rows, write_tables
from tests.comparing import collect_sorted

REPORT = "contract_eligibility_report"


@pytest.fixture
def example(spark, tmp_path):
    return write_tables(tmp_path, **build_worked_example())


def write_mappings_file(directory: Path, *sub_types: str | None) -> str:
    dealer_mappings = [
        {
            "business_type": "NEW_CAR_DEALER",
            "sub_type": sub_type,
            "label": "딜러",
            "eligible": False,
        }
        for sub_type in sub_types
    ]
    path = directory / "mappings.json"
    path.write_text(
        json.dumps(
            {"member_types": dealer_mappings, "commercial_usage": {"PERSONAL": False}}
        )
    )
    return str(path)


def test_every_job_supports_help_flag(capsys):
    for args in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "--counsel-manager" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, example, tmp_path):
    options = [
        "--start",
        "2024-03-01",
        "--end",
        "2024-04-01",
        "--counsel-manager",
        "kim",
    ]
    options += [
        "--mappings",
        write_mappings_file(tmp_path, None),
        "--to-table",
        str(tmp_path / "result"),
    ]
    main([REPORT, example, *options])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted(result_df, "counsel_vehicle_id", "reasons") == [
        (1031, "딜러")
    ]


def test_csv_export_uses_korean_headers(example, tmp_path, capsys):
    main(
        [
            "member_report",
            example,
            "--no-require-log",
            "--to-csv",
            str(tmp_path / "csv"),
        ]
    )
    [csv_path] = Path(capsys.readouterr().out.strip()).glob("*.csv")
    header, *_, oldest_member = csv_path.read_text("utf-8-sig").splitlines()
    assert header.startswith("가입일시,최초계약일")
    assert oldest_member.endswith(",700,5,1,3100,300")


def test_shows_preview_without_output_target(example, capsys):
    main(["audit_card_status", example])
    assert "APPROVED" in capsys.readouterr().out


def test_invalid_options_are_rejected_before_job_runs(tmp_path, capsys):
    for options, expected_error in [
        (
            [
                REPORT,
                "x",
                "--mappings",
                write_mappings_file(tmp_path, None, "IMPORTED"),
            ],
            "overlaps",
        ),
        (
            [REPORT, "x", "--start", "2025-01-01", "--end", "2024-01-01"],
            "after its end",
        ),
        (["check_required_columns", "x", "--specs", "people"], "people is none of"),
        (["daily_report_refresh", "x"], "--out-dir"),
    ]:
        with pytest.raises(SystemExit, match="2"):
            main(options)
        assert expected_error in capsys.readouterr().err


def test_supports_open_ended_period_and_table_name_overrides(spark, tmp_path, out):
    tables = build_worked_example()
    for entry in tables["counsel_status_log"]:
        if entry["counsel_id"] == 108:
            entry["created_at"] = datetime(2040, 1, 1)
    source = write_tables(tmp_path, **tables | {"policyholder": []})
    write_rows(tmp_path / "customer.parquet", "policyholder", tables["policyholder"])
    options = [
        "--start",
        "2024-04-01",
        "--table-names",
        "policyholder=customer",
        "--out-dir",
        out,
    ]
    main(["contract_download", source, *options])
    assert collect_sorted(
        spark.read.parquet(f"{out}/contract_download"), "counsel_id"
    ) == [(104,), (108,)]

"""Test reports and their parameters against manually calculated results."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from leadledger.codes import CANCELLED, COMPLETED, PENDING
from leadledger.config import (
    CONFIRMED_MAPPINGS,
    CURRENT,
    Filters,
    Grade,
    Grades,
    Mappings,
    MemberType,
    Period,
)
from leadledger.plans.quality import audits, differences
from leadledger.plans.reports import cancellations, contracts, members
from leadledger.plans.reports.eligibility import contract_eligibility_report
from tests.brokerage import BrokerageBuilder, build_worked_example
from tests.building import at, write_tables
from tests.comparing import collect_sorted

PASSED = "조건 충족"
FAILED = "조건 미충족"
TO_REVIEW = "확인 필요"


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **build_worked_example())


def collect_in_order(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_member_report(spark, example):
    columns = [
        "member_name",
        "withdrawn",
        "deal_count",
        "self_family_count",
        "total_premium",
    ]
    columns += [
        "first_deal_at",
        "last_deal_at",
        "ad_balance",
        "ad_spend",
        "dealer_sub_type",
    ]
    assert collect_in_order(members.member_report(spark, example), *columns) == [
        ("member 4", "Y", 1, 0, 1100, at("02-17"), at("02-17"), 0, 0, "미분류"),
        ("member 2", "N", 3, 0, 2900, at("02-01"), at("06-01"), 80, 0, "수입"),
        ("member 1", "N", 4, 1, 2500, at("01-01"), at("03-01"), 700, 300, "국산"),
    ]


def test_counts_counsels_without_history_when_log_is_optional(spark, example):
    report = members.member_report(
        spark, example, policy=replace(CURRENT, require_log=False)
    )
    columns = ["member_name", "deal_count", "total_premium", "last_deal_at"]
    assert collect_in_order(report, *columns)[-1] == ("member 1", 5, 3100, at("04-01"))


def test_legacy_member_report_counts_vehicles_and_keeps_rejected_members(
    spark, example
):
    report = members.member_report_legacy(spark, example)
    assert collect_sorted(report, "member_name", "deal_count", "total_premium") == [
        ("member 1", 6, 3200),
        ("member 2", 3, 2900),
        ("member 3", 1, 1000),
        ("member 4", 1, 1100),
        ("member 5", 1, 1200),
    ]


def test_member_download_accepts_custom_grades(spark, example):
    grades = Grades([Grade("NEW_CAR_DEALER", None, "G3")])
    assert set(
        collect_sorted(
            members.member_download(spark, example, grades=grades), "dealer_grade"
        )
    ) == {("G3",)}
    ungraded_df = members.member_download(spark, example, grades=Grades())
    assert set(collect_sorted(ungraded_df, "dealer_grade")) == {(None,)}


def test_eligibility_report(spark, example):
    report = contract_eligibility_report(spark, example)
    assert collect_in_order(
        report, "counsel_vehicle_id", "prev_60d_count", "verdict", "reasons"
    ) == [
        (1041, 0, FAILED, "활동회원 N / 영업용 / 동일 보험사 갱신"),
        (1021, 1, PASSED, "활동회원 Y / 신차딜러(국산) / 영업용 아님 / 타사 갱신"),
        (1031, 1, TO_REVIEW, "기존보험사 정보 없음"),
        (1121, 0, FAILED, "활동회원 N"),
        (1081, 0, TO_REVIEW, "유치회원 없음"),
        (1071, 1, TO_REVIEW, "차량용도 정보 없음"),
        (1011, 0, FAILED, "활동회원 N"),
        (1012, 0, FAILED, "활동회원 N / 동일 보험사 갱신"),
    ]


@pytest.mark.parametrize(
    ("mappings", "reasons"),
    [
        (CONFIRMED_MAPPINGS, "차량용도 미확인(PERSONAL)"),
        (
            Mappings(),
            "회원유형 미확인(NEW_CAR_DEALER/DOMESTIC) / 차량용도 미확인(PERSONAL)",
        ),
    ],
)
def test_no_contract_is_eligible_without_usage_mapping(
    spark, example, mappings, reasons
):
    report = contract_eligibility_report(spark, example, mappings=mappings)
    actual = collect_sorted(report, "counsel_vehicle_id", "verdict", "reasons")
    assert (1021, TO_REVIEW, reasons) in actual
    assert PASSED not in {verdict for _, verdict, _ in actual}


def test_union_of_adjacent_periods_matches_full_report(spark, example):
    boundary = at("03-01")
    later_rows, earlier_rows = (
        contract_eligibility_report(spark, example, period=period).collect()
        for period in (Period(start=boundary), Period(end=boundary))
    )
    assert [row.counsel_vehicle_id for row in later_rows] == [1041, 1021, 1031]
    assert (
        later_rows + earlier_rows
        == contract_eligibility_report(spark, example).collect()
    )


@pytest.mark.parametrize(
    ("filters", "vehicles"),
    [
        (Filters(verdict=TO_REVIEW, new_insurer="KB손해보험"), [1031, 1081]),
        (Filters(new_insurer="KB"), []),
        (Filters(member_type="GA"), [1121]),
        (Filters(counsel_manager="lE"), [1021]),
        (Filters(member_name="M%R_2"), [1071]),
        (Filters(member_name="member\\"), []),
    ],
)
def test_filters(spark, example, filters, vehicles):
    report = contract_eligibility_report(spark, example, filters=filters)
    assert [row.counsel_vehicle_id for row in report.collect()] == vehicles


def test_cancellation_reports(spark, example):
    report = cancellations.cancellation_report(spark, example)
    columns = ["plate", "deal_date", "cancelled_date", "credited", "customer_phone"]
    assert collect_in_order(report, *columns) == [
        ("car 1141", "2024-02-03", "2024-02-20", "N", '="000-1234-5678"')
    ]
    first_cancellation_period = Period(at("02-10"), at("02-20"))
    filtered_df = cancellations.cancellation_report(
        spark, example, period=first_cancellation_period
    )
    assert filtered_df.isEmpty()
    legacy_df = cancellations.cancellation_report_legacy(spark, example)
    assert collect_in_order(legacy_df, "plate", "national_id") == [
        ("car 1141", None),
        ("car 1151", None),
    ]
    download_df = cancellations.cancellation_download(spark, example)
    assert collect_in_order(
        download_df, "customer_name", "customer_phone", "deal_at", "dealer_grade"
    ) == [("박***", "***5678", at("02-03"), "G2")]


def test_contract_reports(spark, example):
    download_df = contracts.contract_download(spark, example)
    mismatches_df = download_df.filter("manager_mismatch = 'Y'")
    assert collect_sorted(mismatches_df, "plate") == [("car 1021",), ("car 1121",)]
    legacy_rows = contracts.contract_report_legacy(spark, example).collect()
    legacy_vehicle_ids = [int(row.plate.removeprefix("car ")) for row in legacy_rows]
    assert legacy_vehicle_ids == [
        1161,
        1041,
        1021,
        1031,
        1121,
        1111,
        1091,
        1081,
        1011,
        1012,
    ]


def test_reports_reason_for_each_excluded_vehicle(spark, example):
    exclusions_df = differences.report_exclusions(spark, example)
    assert collect_sorted(exclusions_df, "counsel_vehicle_id", "reason") == [
        (1022, "vehicle_deleted"),
        (1051, "no_log"),
        (1061, "no_customer"),
        (1091, "card_rejected"),
        (1101, "member_withdrawn"),
        (1111, "performance_excluded"),
        (1131, "test_manager"),
        (1161, "no_deal_time"),
        (1171, "counsel_deleted"),
    ]


def test_audits(spark, example):
    assert collect_sorted(audits.audit_missing_logs(spark, example)) == [(COMPLETED, 1)]
    assert collect_sorted(audits.audit_vehicles_per_contract(spark, example)) == [
        (1, 13),
        (2, 1),
    ]
    assert collect_sorted(
        audits.audit_balance_mismatch(spark, example), "id", "diff"
    ) == [(2, -30)]


def test_handles_null_flags_missing_members_and_reinstatements(spark, tmp_path):
    builder = BrokerageBuilder()
    builder.member(1)
    builder.counsel(1, 77, PENDING, [(PENDING, "01-01")], [("DB", 1)], is_deleted=None)
    builder.counsel(
        2, 77, PENDING, [(PENDING, "01-02")], [(None, 1)], join_insurer_code=None
    )
    reinstated_history = [(PENDING, "01-03"), (CANCELLED, "01-04"), (PENDING, "01-05")]
    builder.counsel(3, 1, COMPLETED, reinstated_history, [("DB", 1)], "01-06")
    source = write_tables(tmp_path, **builder.tables)

    columns = ["counsel_id", "deal_date", "prev_60d_count", "active_member", "reasons"]
    assert collect_sorted(contract_eligibility_report(spark, source), *columns) == [
        (1, "2024-01-01", 0, None, "유치회원 없음"),
        (2, "2024-01-02", 1, None, "유치회원 없음 / 새가입보험사 정보 없음"),
        (3, "2024-01-03", 0, "N", "활동회원 N"),
    ]
    assert collect_sorted(
        contracts.contract_report_legacy(spark, source), "counsel_id"
    ) == [(2,), (3,)]
    assert cancellations.cancellation_report(spark, source).isEmpty()


@pytest.mark.parametrize(
    "sub_types", [(None, "A"), ("A", None), ("A", "A"), (None, None)]
)
def test_rejects_overlapping_member_mappings(sub_types):
    with pytest.raises(ValueError, match="overlaps"):
        Mappings([MemberType("GA", sub_type, "label", True) for sub_type in sub_types])
    with pytest.raises(ValueError, match="overlaps"):
        Grades([Grade("GA", sub_type, "G3") for sub_type in sub_types])


def test_period_rejects_reversed_or_timezone_aware_bounds():
    with pytest.raises(ValueError, match="after its end"):
        Period(at("02-01"), at("01-01"))
    with pytest.raises(ValueError, match="time zone"):
        Period(datetime(2024, 1, 1, tzinfo=UTC))

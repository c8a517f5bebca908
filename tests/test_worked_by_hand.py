"""Test jobs against hand-calculated results, independent of their SQL. All input is synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from leadledger.cli import discover_jobs
from leadledger.codes import CANCELLED, COMPLETED, PENDING, QUOTING
from leadledger.config import Filters, Policy
from tests.brokerage import BrokerageBuilder, build_worked_example
from tests.building import at, write_tables
from tests.comparing import sort_rows, collect_sorted

JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 1) for month in range(1, 7))
KB, DB = "KB손해보험", "DB손해보험"
PASSED = "조건 충족"
FAILED = "조건 미충족"
TO_REVIEW = "확인 필요"


class Case(NamedTuple):
    job: str
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str
    options: dict


CASES: list[Case] = []


def register_case(tables, job, columns, *expected_rows, where="true", **options):
    CASES.append(Case(job, tables, columns, list(expected_rows), where, options))


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def revenue():
    tables = build_worked_example()
    # Counsel 116 has no deal timestamp, 104 renews with the same insurer, and 108 has no manager.
    register_case(
        tables,
        "monthly_revenue",
        "deal_month contract_count vehicle_count premium credited_premium",
        (JAN, 1, 2, 300, 100),
        (FEB, 3, 3, 3000, 3000),
        (MAR, 2, 2, 700, 700),
        (APR, 1, 1, 500, 0),
        where="level = 'month'",
    )
    register_case(tables, "revenue_double_count_risk", "*", (APR, MAY, 1, 0, 500))
    register_case(
        tables,
        "manager_performance",
        "deal_month manager_id contract_count mismatch_count credited_premium premium_rank",
        (JAN, 1, 1, 0, 100, 1),
        (FEB, 1, 2, 1, 2100, 1),
        (MAR, 1, 1, 0, 400, 1),
        (MAR, 2, 1, 1, 300, 2),
        (APR, 1, 1, 0, 0, 1),
    )
    switches = [
        (DB, KB, 5, 4300, 5 / 6),
        (DB, "ETC", 1, 800, 1 / 6),
        (KB, KB, 2, 700, 1.0),
    ]
    register_case(tables, "insurer_switch_matrix", "*", *switches)


def cancellations():
    builder = BrokerageBuilder()
    builder.member(1)
    builder.member(2, is_deleted=True)
    # Cancellation edge cases: last second of the month, exactly 30 days after the deal,
    # 30 days plus one second, and no cancellation log entry.
    for counsel_id, cancel_times in enumerate(
        [["01-31 23:59:59"], ["02-01"], ["02-01 00:00:01"], []], 1
    ):
        log = [(PENDING, "01-02"), *((CANCELLED, time) for time in cancel_times)]
        completed_at = (
            "01-02" if counsel_id == 1 else "02-01" if counsel_id == 2 else None
        )
        builder.counsel(
            counsel_id,
            1,
            CANCELLED,
            log,
            [("DB", 100), ("KB", 10), ("DB", None)],
            completed_at,
        )
    # Excluded from all listings: counsel 5 has a withdrawn member and 6 has only a deleted vehicle.
    log = [(PENDING, "03-01"), (CANCELLED, "05-01")]
    builder.counsel(5, 2, CANCELLED, log, [("DB", 100)])
    builder.counsel(6, 1, CANCELLED, log, [("DB", 100, "deleted")])
    builder.counsel(7, 1, PENDING, log[:1], [], join_insurer_code=None)

    register_case(
        builder.tables, "revenue_restatements", "*", (JAN, FEB, 2, 6, 220, 200)
    )
    rates = [
        (JAN, KB, 4, 4, 2, 1.0),
        (MAR, KB, 2, 2, 0, 1.0),
        (MAR, None, 1, 0, 0, 0.0),
    ]
    register_case(builder.tables, "cancellation_rates", "*", *rates)
    register_case(
        builder.tables,
        "cancellation_date_differences",
        "counsel_id shown_deal_date days_apart same_month",
        (2, FEB, 30, False),
        (3, None, None, False),
        (4, None, None, False),
    )


def contract_changes():
    builder = BrokerageBuilder()
    signed_log = [(PENDING, "01-05")]
    builder.counsel(
        1, 1, PENDING, signed_log, [], is_deleted=True, updated_at=at("02-29 23:59:59")
    )
    builder.counsel(
        2, 1, PENDING, signed_log, [], is_deleted=True, updated_at=at("03-01")
    )
    builder.counsel(3, None, PENDING, [(PENDING, "03-01")], [], updated_at=at("03-01"))
    builder.counsel(
        4, 1, CANCELLED, [*signed_log, (CANCELLED, "04-01")], [], updated_at=at("04-01")
    )
    # Counsels 5 and 6 lack their final log entries. The gaps predate as_of, so are not changes.
    builder.counsel(5, 1, CANCELLED, signed_log, [], updated_at=at("01-09"))
    builder.counsel(6, 1, PENDING, [(QUOTING, "01-01")], [])
    changes = [(2, "deleted", PENDING), (3, "signed", None), (4, "cancelled", PENDING)]
    columns = "counsel_id change status_then"
    register_case(
        builder.tables, "contract_changes_since", columns, *changes, as_of=at("03-01")
    )
    register_case(
        builder.tables, "contract_changes_since", columns, as_of=datetime(2100, 1, 1)
    )


def advertising():
    builder = BrokerageBuilder()
    builder.counsel(1, 1, PENDING, [(PENDING, "01-01")], [("DB", 1)] * 4 + [("KB", 1)])
    entries = table(
        "id user_id counsel_vehicle_id type status amount remaining_amount created_at",
        (1, 1, 11, "ACCUMULATE", "COMPLETED", 100, 100, at("01-31 23:59:59")),
        (2, 1, 12, "ACCUMULATE", "COMPLETED", None, 100, at("03-02")),
        (3, 1, 0, "WITHDRAW", "COMPLETED", 30, 75, at("03-01")),
        (4, 1, 12, "ACCUMULATE", "PENDING", 50, 999, at("03-03")),
        (5, 2, 13, "ACCUMULATE", "COMPLETED", 7, None, at("02-01")),
        (6, 1, 14, "ACCUMULATE", "REJECTED", 9, 0, at("03-04")),
        (7, 1, 15, "ACCUMULATE", "COMPLETED", 10, 85, at("04-01")),
    )
    tables = builder.tables | {
        "ad_point_transactions": [entry | {"source": "SYSTEM"} for entry in entries]
    }
    register_case(
        tables,
        "ledger_balance_replay",
        "id replayed_balance drift first_drift",
        *[(1, 100, 0, False), (2, 100, 0, False), (3, 70, 5, True), (7, 80, 5, False)],
        (5, 7, None, False),
    )
    register_case(
        tables,
        "ledger_monthly_statement",
        "*",
        (1, JAN, 1, 0, 100, 0, 100),
        (1, FEB, 0, 100, 0, 0, 100),
        (1, MAR, 2, 100, 0, 30, 75),
        (1, APR, 1, 75, 10, 0, 85),
        (2, FEB, 1, 0, 7, 0, 0),
    )
    register_case(
        tables,
        "accrual_reconciliation",
        "*",
        (12, "repeated", 1, 2, 50),
        (13, "wrong_member", 1, 1, 7),
        (14, "missing", 1, 0, 0),
        (15, "unearned", None, 1, 10),
    )
    register_case(tables, "ad_balance", "*", (1, 7, 85), (2, 5, None))
    register_case(tables, "ad_spend", "*", (1, 30))


def rules():
    tables = build_worked_example()
    milestones = [
        (101, at("01-01"), None),
        (103, None, None),
        (114, at("02-01"), at("02-20")),
    ]
    register_case(
        tables,
        "status_milestones",
        "*",
        *milestones,
        where="counsel_id IN (101, 103, 105, 114)",
    )
    deal_times = [(103, at("03-01")), (116, None)]
    register_case(
        tables,
        "contracts",
        "counsel_id deal_at",
        *deal_times,
        where="pending_at IS NULL OR counsel_id > 113",
    )
    register_case(
        tables,
        "cancellations",
        "counsel_id cancelled_at",
        (114, at("02-20")),
        (115, None),
    )
    prior_counts = [(102, 1), (103, 1), (107, 1)]
    register_case(
        tables,
        "prior_activity",
        "counsel_id prev_60d_count",
        *prior_counts,
        where="prev_60d_count <> 0",
    )
    credit_flags = [(1012, "N"), (1031, "Y"), (1041, "N")]
    insurer_filter = f"NOT old_insurer <=> '{DB}'"
    register_case(
        tables,
        "same_insurer_credit",
        "counsel_vehicle_id credited",
        *credit_flags,
        where=insurer_filter,
    )
    credited_premiums = [(101, 100), (102, 300), (103, 400), (116, 1700)]
    register_case(
        tables,
        "credited_deals",
        "counsel_id credited_premium",
        *credited_premiums,
        where="user_id = 1",
    )

    rollup_columns = "member_id deal_count total_premium"
    member_filter = "ifnull(member_id, 1) = 1"
    register_case(
        tables,
        "member_deal_rollup",
        rollup_columns,
        (1, 4, 2500),
        (None, 1, 900),
        where=member_filter,
    )
    register_case(
        tables,
        "member_vehicle_rollup",
        rollup_columns,
        (1, 6, 3200),
        (None, 1, 900),
        where=member_filter,
    )
    expected_members = [(1, "Kim", "N"), (2, None, "N"), (4, "Kim", "Y")]
    register_case(
        tables,
        "reportable_members",
        "member_id member_manager withdrawn",
        *expected_members,
    )
    register_case(
        tables,
        "reportable_deals",
        "counsel_id",
        *zip([101, 102, 103, 104, 107, 108, 112, 116]),
    )
    register_case(
        tables,
        "manager_mismatch",
        "counsel_id",
        (102,),
        (112,),
        where="manager_mismatch = 'Y'",
    )
    labels = [
        (103, "기타", KB, "가입완료", "신규", "N"),
        (107, "기타", "ETC", "지급대기", "신규", "N"),
    ]
    register_case(
        tables, "counsel_labels", "*", *labels, where="counsel_id IN (103, 107)"
    )
    register_case(
        tables,
        "member_labels",
        "member_type is_eligible dealer_grade withdrawn",
        ("신차딜러(수입)", True, "G1", "N"),
        ("NEW_CAR_DEALER", None, None, "Y"),
        where="member_id IN (2, 4)",
    )
    register_case(tables, "missing_log_impact", "*", (1, 4, 1, 2500, 600, at("04-01")))
    register_case(
        tables,
        "legacy_member_differences",
        "*",
        (1, "changed", 6, 4, 3200, 2500),
        (3, "legacy_only", 1, None, 1000, None),
        (5, "legacy_only", 1, None, 1200, None),
    )


def verdicts():
    decisions = table(
        "decision_id counsel_vehicle_id decision verdict_seen decided_at",
        (1, 1011, "REJECTED", FAILED, at("06-01")),
        (2, 1011, "APPROVED", FAILED, at("06-01")),
        (3, 1011, "rejected", FAILED, at("06-02")),
        (4, 1021, "APPROVED", None, at("06-02")),
        (5, 1021, "REJECTED", PASSED, at("06-01")),
        (6, 1031, "REJECTED", TO_REVIEW, at("06-01")),
        (7, 1091, "APPROVED", FAILED, at("06-01")),
    )
    tables = build_worked_example() | {"review_decision": decisions * 2}
    register_case(
        tables,
        "review_override_rates",
        "verdict decided_count outdated_count overturned_count overturned_premium approval_rate",
        (FAILED, 1, 0, 1, 100, 1.0),
        (PASSED, 0, 1, 0, 0, None),
        (TO_REVIEW, 1, 0, 0, 0, 0.0),
        where="decided_count + outdated_count > 0",
    )
    register_case(
        tables,
        "eligibility_review_backlog",
        "*",
        ("기존보험사 정보 없음", 1, 1, 400, at("03-01")),
        ("유치회원 없음", 1, 1, 900, at("02-15")),
        ("차량용도 정보 없음", 1, 1, 800, at("02-10")),
    )
    register_case(
        tables,
        "eligibility_conditions",
        "condition_no status text",
        *[(1, "UNKNOWN", "유치회원 없음"), (2, "UNKNOWN", None)],
        *[(3, "PASS", "영업용 아님"), (4, "PASS", "타사 갱신")],
        where="counsel_id = 108",
    )
    register_case(
        tables,
        "eligibility_verdict_summary",
        "*",
        (JAN, "신차딜러(국산)", 2, 0, 2, 0, 2, 0, 0, 1, 0),
        (FEB, None, 1, 0, 0, 1, 0, 0, 0, 0, 0),
        (MAR, "신차딜러(국산)", 2, 1, 0, 1, 0, 0, 0, 0, 300),
        where="member_type IS NULL OR month(deal_month) IN (1, 3)",
    )
    columns = "counsel_vehicle_id shipped_verdict verdict"
    register_case(
        tables,
        "eligibility_mapping_impact",
        columns,
        (1021, TO_REVIEW, PASSED),
        where="changed",
    )
    searches = {
        "lee": Filters(counsel_manager="L_E"),
        "open": Filters(TO_REVIEW, member_name=""),
    }
    matches = [("lee", 1021), ("open", 1031), ("open", 1071)]
    register_case(
        tables,
        "contract_eligibility_search",
        "search_name counsel_vehicle_id",
        *matches,
        searches=searches,
    )


def proposed_rules():
    entry = {"group_code": "INSURER", "common_code": "ETC", "common_code_name": "Other"}
    tables = build_worked_example() | {"common_code": [entry | {"is_active": True}]}
    job = "report_rule_change_preview"
    columns = "row_id column_name current_value proposed_value"
    register_case(tables, job, columns)
    register_case(
        tables,
        job,
        columns,
        (1071, "new_insurer", "ETC", "Other"),
        where="row_id = 1071 AND column_name = 'new_insurer'",
        policy=Policy(code_table_labels=True),
    )
    # With require_log=False, counsel 105 is included despite having no status log.
    # It is the only contract in the 60-day lookback window of 104.
    register_case(
        tables,
        job,
        columns,
        (1, "deal_count", "4", "5"),
        (1, "last_deal_at", "2024-03-01 00:00:00.000000", "2024-04-01 00:00:00.000000"),
        (1, "total_premium", "2500", "3100"),
        (1041, "active_member", "N", "Y"),
        (1041, "prev_60d_count", "0", "1"),
        (
            1041,
            "reasons",
            "활동회원 N / 영업용 / 동일 보험사 갱신",
            "영업용 / 동일 보험사 갱신",
        ),
        (1051, None, None, None),
        policy=Policy(require_log=False),
    )
    lookback_policy = Policy(look_back_days=61)
    count_filter = "column_name = 'prev_60d_count'"
    register_case(
        tables,
        job,
        columns,
        (1041, "prev_60d_count", "0", "2"),
        where=count_filter,
        policy=lookback_policy,
    )

    options = {"policy": Policy(require_log=False)}
    register_case(
        tables,
        "contract_download",
        "premium",
        (600,),
        where="counsel_id = 105",
        **options,
    )
    register_case(
        tables,
        "member_download",
        "deal_count",
        (5,),
        where="member_name = 'member 1'",
        **options,
    )
    april_filter = "report = 'contract_eligibility_report' AND month(report_month) = 4"
    register_case(
        tables,
        "daily_report_refresh",
        "row_count premium",
        (2, 1100),
        where=april_filter,
        **options,
    )


def members():
    tables = build_worked_example()
    register_case(
        tables,
        "top_members_by_month",
        "deal_month member_id credited_premium premium_share",
        *[
            (JAN, 1, 100, 1.0),
            (FEB, 2, 1500, 1500 / 2600),
            (MAR, 1, 700, 1.0),
            (JUN, 2, 1400, 1.0),
        ],
        places=1,
    )
    cohort = [(0, 1, 1), (1, 5, 6), (2, 1, 2), (3, 1, 1), (5, 1, 1)]
    register_case(
        tables,
        "member_cohort_retention",
        "months_since active_members contract_count",
        *cohort,
    )
    # Member 2 closed a deal on 10 February, so 10 April is their last active day.
    register_case(
        tables,
        "daily_active_members",
        "*",
        *[(JAN, 0, 0, 0), (date(2024, 1, 2), 1, 1, 0)],
        *[(date(2024, 4, 10), 6, 0, 0), (date(2024, 4, 11), 5, 0, 1)],
        where="activity_date < '2024-01-03' OR activity_date IN ('2024-04-10', '2024-04-11')",
    )
    for day, expected_rows in ((10, [(2, 1, 0)]), (16, []), (17, [(1, 2, 13)])):
        columns = "member_id recent_deals days_left"
        register_case(
            tables,
            "activity_expiry_list",
            columns,
            *expected_rows,
            run_day=date(2024, 4, day),
        )


def histories():
    builder = BrokerageBuilder()
    log = [(QUOTING, "01-31 23:59:50"), (QUOTING, "01-31 23:59:55"), (PENDING, "02-01")]
    builder.counsel(
        1, 1, PENDING, log, [], channel_path="RENEWAL", renewal_origin_counsel_id=2
    )
    builder.counsel(
        2, 1, COMPLETED, [(QUOTING, "01-10"), (None, "03-01")], [], is_renewal=None
    )
    builder.counsel(
        3, 1, COMPLETED, [], [], is_renewal=True, renewal_origin_counsel_id=99
    )
    builder.counsel(4, 1, QUOTING, [], [])
    tables = builder.tables
    log_rows = builder.tables["counsel_status_log"]
    log_rows[1] |= {"previous_counsel_status": QUOTING, "customer_id": 2}
    log_rows[4] |= {"previous_counsel_status": QUOTING}
    log_rows.append(log_rows[1])

    register_case(
        tables,
        "counsel_funnel",
        "channel counsel_kind lead_count quoted_count pending_count completed_count contract_count",
        *[
            ("갱신", "신규", 1, 1, 1, 0, 1),
            ("기타", "신규", 2, 1, 0, 0, 1),
            ("기타", "갱신", 1, 0, 0, 0, 0),
        ],
    )
    dwell_times = [(QUOTING, 1, 1, 10), (PENDING, 0, 1, None)]
    register_case(
        tables,
        "status_dwell_times",
        "status closed_stays open_stays median_seconds",
        *dwell_times,
    )
    status_counts = [
        (JAN, QUOTING, 2),
        (FEB, QUOTING, 1),
        (FEB, PENDING, 1),
        (MAR, PENDING, 1),
    ]
    register_case(
        tables, "month_end_status_counts", "*", *status_counts, (MAR, None, 1)
    )
    violations = [
        (1, PENDING, PENDING, True, 3, 1, 13),
        (2, COMPLETED, None, False, 2, 0, None),
    ]
    register_case(tables, "check_status_history", "*", *violations)
    register_case(tables, "check_copied_ids", "*", ("log_customer", 12, 2, 1))
    flags = [(False, True, "found", 1, 0.25), (False, False, "none", 2, 0.5)]
    register_case(
        tables, "check_renewal_flags", "*", *flags, (True, False, "missing", 1, 0.25)
    )


def renewals():
    builder = BrokerageBuilder()
    for counsel_id, deal_date, end_date, origin_id, insurer in [
        (1, "01-01", MAR, None, "KB"),
        (2, "02-20", MAY, 1, "DB"),
        (3, "04-30", JUN, 99, "KB"),
        (4, "06-01", None, 4, "KB"),
    ]:
        overrides = {
            "renewal_origin_counsel_id": origin_id,
            "join_insurer_code": insurer,
        }
        builder.counsel(
            counsel_id,
            counsel_id,
            PENDING,
            [(PENDING, deal_date)],
            [("AXA", 5)],
            insurance_end_dt=end_date,
            **overrides,
        )
    tables = builder.tables
    for vehicle, vin in zip(
        tables["counsel_vehicle"], ["V1", "V1", " v1", "V1"], strict=True
    ):
        vehicle["vin"] = vin

    register_case(
        tables,
        "renewal_due_list",
        "counsel_id days_left",
        (2, 61),
        run_day=MAR,
        horizon_days=92,
    )
    retention = [
        (MAR, KB, 1, 1, 1, 1, 1.0),
        (MAY, DB, 1, 0, 0, 0, 0.0),
        (JUN, KB, 1, 0, 0, 0, 0.0),
    ]
    register_case(tables, "renewal_retention", "*", *retention)
    chains = [
        (1, "root", 1, 0, 1, 2),
        (2, "root", 1, 1, 1, 2),
        (3, "dangling", 3, 0, 3, 1),
    ]
    register_case(
        tables, "renewal_chains", "*", *chains, (4, "cycle", None, None, None, None)
    )
    register_case(
        tables, "overlapping_policies", "*", (21, 2, "V1", 1, 3), (31, 3, "V1", 1, 2)
    )


def quotes():
    builder = BrokerageBuilder()
    builder.counsel(1, 1, PENDING, [(PENDING, "01-01")], [("DB", 120), ("DB", None)])
    estimates = table(
        "estimate_id request_vehicle_id parent_estimate_id insurer_amounts created_at",
        (1, 1, None, '{"KB":100,"DB":100}', at("01-01 00:01")),
        (2, 1, 1, '{"KB":"110","DB":90,"AXA":null}', at("01-01 00:01")),
        (3, 1, 2, "called instead", at("01-01 00:05")),
        (4, 2, 99, '{"DB":7}', at("01-01 00:02")),
    )
    request_vehicles = table(
        "request_vehicle_id request_id counsel_vehicle_id",
        (1, 1, 11),
        (2, 1, 12),
        (3, 2, 11),
    )
    tables = builder.tables | {
        "comparison_estimate": estimates * 2,
        "comparison_request_vehicle": request_vehicles * 2,
        "comparison_request": table("request_id", (1,), (2,), (3,)),
    }
    amounts = [(2, "DB", 90), (2, "KB", 110), (3, None, None)]
    register_case(
        tables,
        "quote_amounts",
        "estimate_id insurer amount",
        *amounts,
        where="estimate_id IN (2, 3)",
    )
    register_case(
        tables,
        "insurer_quote_ranking",
        "*",
        (JAN, "DB", 2, 2, 1.0, 0.0),
        (JAN, "KB", 2, 1, 1.5, 10.0),
    )
    comparisons = [
        (11, 2, 2, "DB", 90, 110, 120, 30),
        (12, 4, 1, "DB", 7, None, None, None),
    ]
    register_case(tables, "quote_vs_contract", "*", *comparisons)
    turnaround_times = [(1, 2, 3, 120), (2, 1, 0, None), (3, 0, 0, None)]
    register_case(
        tables,
        "quote_turnaround",
        "request_id vehicle_count revision_count turnaround_seconds",
        *turnaround_times,
    )
    revisions = [
        (1, "root", 1, 0, False),
        (2, "root", 1, 1, False),
        (3, "root", 1, 2, True),
    ]
    register_case(
        tables, "quote_revision_chains", "*", *revisions, (4, "dangling", 4, 0, True)
    )


def codes_and_customers():
    builder = BrokerageBuilder()
    builder.member(1, sales_channel_id=2, user_id="myTEST")
    builder.member(2, sales_channel_id=None, is_associate=None, business_type=None)
    for counsel_id, created_at in enumerate(["01-31 23:59:59", "02-01"], start=1):
        builder.counsel(
            counsel_id,
            1,
            PENDING,
            [(PENDING, created_at)],
            [("DB", 50)],
            created_at=at(created_at),
        )
    entries = table(
        "code_id group_code common_code common_code_name parent_code_id code_depth active_end_dt",
        (1, "SALES_CHANNEL", None, "all", None, 1, None),
        (2, "SALES_CHANNEL", None, "north", 1, 3, None),
        (3, "INSURER", "KB", "Old KB", 3, 1, date(2024, 1, 31)),
        (None, "INSURER", "AXA", "Axa", None, 1, None),
    )
    customers = table(
        "customer_id customer_phone_number customer_sub_phone_number",
        *[
            (1, "000-10001", "1234567"),
            (2, "00010001", "00020002"),
            (3, None, "000 2 0002"),
        ],
        *[(4, "1234567", "00000000"), (5, "00000000", None)],
    )
    active_codes = [entry | {"is_active": True} for entry in entries]
    tables = builder.tables | {"common_code": active_codes, "policyholder": customers}

    register_case(
        tables,
        "dictionary_labels",
        "*",
        (1, None, PENDING, "Old KB"),
        (2, None, PENDING, "KB"),
    )
    paths = [(1, "all", True), (2, "all > north", False), (3, None, None)]
    register_case(tables, "code_tree_paths", "code_id path depth_matches", *paths)
    register_case(
        tables, "sales_channel_rollup", "*", (1, 0, 1, 2, 100), (2, 1, 1, 2, 100)
    )
    register_case(
        tables,
        "customer_phone_clusters",
        "*",
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    )
    register_case(tables, "audit_code_dictionary", "*", ("INSURER", "AXA", "Axa"))
    register_case(tables, "audit_test_accounts", "id", (1,))
    register_case(tables, "audit_associate_values", "*", (False,), (None,))
    type_counts = [("NEW_CAR_DEALER / DOMESTIC", 1), (None, 1)]
    register_case(
        tables,
        "audit_code_profile",
        "val cnt",
        *type_counts,
        where="col = 'business_type'",
    )
    column_filter = "table_name = 'users' AND column_name = 'business_type'"
    register_case(
        tables,
        "check_required_columns",
        "row_count null_count",
        (2, 1),
        where=column_filter,
    )


def audits():
    tables = build_worked_example()
    register_case(
        tables, "audit_card_status", "*", ("APPROVED", 4), ("REJECTED", 1), (None, 1)
    )
    register_case(
        tables,
        "audit_counsel_status",
        "*",
        (PENDING, 9),
        (COMPLETED, 5),
        (CANCELLED, 2),
    )
    transitions = [
        (None, PENDING, 14),
        (None, COMPLETED, 2),
        (None, CANCELLED, 2),
        (None, QUOTING, 1),
    ]
    register_case(tables, "audit_status_transitions", "*", *transitions)
    null_subtype_counts = [("GA", 3), ("NEW_CAR_DEALER", 1)]
    register_case(
        tables,
        "audit_member_types",
        "business_type cnt",
        *null_subtype_counts,
        where="business_sub_type IS NULL",
    )
    register_case(tables, "audit_missing_logs", "*", (COMPLETED, 1))
    register_case(tables, "audit_vehicles_per_contract", "*", (1, 13), (2, 1))
    register_case(tables, "audit_missing_prior_insurer", "*", (None, 15, 1))
    register_case(tables, "audit_balance_mismatch", "id diff", (2, -30))
    register_case(
        tables,
        "audit_unmapped_codes",
        "*",
        ("channel_path", None, 17),
        ("join_insurer_code", "ETC", 1),
    )


for topic in (
    *(
        revenue,
        cancellations,
        contract_changes,
        advertising,
        rules,
        verdicts,
        proposed_rules,
    ),
    *(members, histories, renewals, quotes, codes_and_customers, audits),
):
    topic()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since each uses only one or two cores."""
    selected_items = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = {item.name: item.callspec.params["case"] for item in selected_items}
    datasets = {id(case.tables): case.tables for case in cases.values()}
    source_dirs = {
        key: write_tables(tmp_path_factory.mktemp("t"), **tables)
        for key, tables in datasets.items()
    }

    def run_case(case: Case) -> list[tuple]:
        result_df = discover_jobs()[case.job](
            spark, source_dirs[id(case.tables)], **case.options
        )
        return collect_sorted(result_df.filter(case.where), *case.columns.split())

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_case, case) for name, case in cases.items()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=[case.job for case in CASES])
def test_job_returns_expected_rows(request, results, case):
    assert results[request.node.name].result() == sort_rows(case.rows)

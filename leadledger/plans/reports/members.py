"""Member reports: one row per partner member, with lifetime totals and advertising credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.config import CURRENT, DEFINED_GRADES, LEGACY, Grades, Policy
from leadledger.functions.labels import dealer_grade
from leadledger.operators import credit
from leadledger.operators.ledger import ad_balances
from leadledger.operators.lifecycle import contracts
from leadledger.operators.population import reportable_members
from leadledger.plans.reports.layout import select_report_columns
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables, open_tables

# Member report columns mapped to their business-facing headers.
REPORT_COLUMNS = {
    "signed_up_at": "가입일시",
    "first_deal_at": "최초계약일",
    "last_deal_at": "최종계약일",
    "member_name": "딜러이름",
    "member_login": "로그인ID",
    "member_phone": "연락처",
    "member_manager": "담당매니저",
    "business_type": "소속구분",
    "dealer_sub_type": "딜러세부유형",
    "primary_affiliation": "1차소속",
    "secondary_affiliation": "2차소속",
    "membership": "회원구분",
    "withdrawn": "탈퇴여부",
    "ad_balance": "잔여광고비",
    "deal_count": "누적계약체결수",
    "self_family_count": "본인가족계약건수",
    "total_premium": "누적총원수보험료",
    "ad_spend": "누적광고비",
}
DOWNLOAD_COLUMNS = dict(
    ("dealer_grade", "회원유형") if name == "dealer_sub_type" else (name, header)
    for name, header in REPORT_COLUMNS.items()
)
LEGACY_COLUMNS = {
    name: header
    for name, header in REPORT_COLUMNS.items()
    if name not in ("dealer_sub_type", "self_family_count")
}


def member_results(tables: Tables, policy: Policy = CURRENT) -> DataFrame:
    """Return reportable members with their credited deal totals, defaulting to 0."""
    deals = contracts(
        tables["counsel_application"], tables["counsel_status_log"], policy
    )
    totals = credit.member_deal_rollup(
        credit.credited_deals(deals, tables["counsel_vehicle"])
    )
    members = reportable_members(tables, policy).join(totals, "member_id", "left")
    return members.fillna(0, ["deal_count", "self_family_count", "total_premium"])


def get_legacy_member_results(tables: Tables) -> DataFrame:
    """Return the legacy report's members with totals computed under the legacy rules."""
    deals = contracts(
        tables["counsel_application"], tables["counsel_status_log"], LEGACY
    )
    vehicles = credit.with_active_vehicles(deals, tables["counsel_vehicle"], LEGACY)
    totals = credit.member_vehicle_rollup(vehicles)
    members = reportable_members(tables, LEGACY).join(totals, "member_id", "left")
    return members.fillna(0, ["deal_count", "total_premium"])


def _with_advertising(members: DataFrame, tables: Tables) -> DataFrame:
    accounts = ad_balances(tables["ad_point_transactions"])
    joined = members.join(
        accounts.withColumnRenamed("user_id", "member_id"), "member_id", "left"
    )
    return joined.fillna(0, ["ad_balance", "ad_spend"])


def get_reportable_members(tables: Tables, policy: Policy = CURRENT) -> DataFrame:
    """Build the base DataFrame for the member report and its download."""
    return _with_advertising(member_results(tables, policy), tables)


def _sort_by_signup_desc(members: DataFrame) -> DataFrame:
    return members.orderBy(F.desc("signed_up_at"), "member_id")


def member_report(
    spark: SparkSession, source: Source, *, policy: Policy = CURRENT
) -> DataFrame:
    """Return each reportable member's credited contracts, premium, ad balance and ad spend.

    Filters out members who have a rejected business card, are excluded from performance or are
    managed by a test account. Withdrawn members are included and flagged. Rows are sorted by
    sign-up time, descending.
    """
    members = get_reportable_members(open_tables(spark, source), policy)
    return select_report_columns(_sort_by_signup_desc(members), REPORT_COLUMNS)


def member_download(
    spark: SparkSession,
    source: Source,
    *,
    grades: Grades = DEFINED_GRADES,
    policy: Policy = CURRENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the member report as a download, with the dealer grade in place of the sub-type."""
    members = get_reportable_members(open_tables(spark, source), policy)
    report = select_report_columns(
        members, DOWNLOAD_COLUMNS, dealer_grade=dealer_grade(grades)
    )
    sort_keys = [F.desc("signed_up_at"), F.asc("member_login")]
    return publish_table(report.orderBy(*sort_keys), out_dir, "member_download")


def member_report_legacy(spark: SparkSession, source: Source) -> DataFrame:
    """Reproduce the legacy member report still in use, preserving its defects for reconciliation.

    It counts vehicles as contracts, credits vehicles that did not change insurer, and includes
    rejected and performance-excluded members.
    """
    tables = open_tables(spark, source)
    members = _with_advertising(get_legacy_member_results(tables), tables)
    return select_report_columns(_sort_by_signup_desc(members), LEGACY_COLUMNS)

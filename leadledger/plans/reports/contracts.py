"""Contract reports without eligibility results: one row per vehicle, latest deal first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.config import (
    ALL_TIME,
    CURRENT,
    DEFINED_GRADES,
    LEGACY,
    Grades,
    Period,
    Policy,
)
from leadledger.functions.labels import dealer_grade
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.dictionary import with_insurer_names
from leadledger.operators.lifecycle import contracts
from leadledger.operators.periods import get_contracts_in_period
from leadledger.operators.population import reportable_deals, with_manager
from leadledger.plans.reports.layout import (
    masked_customer_columns,
    select_report_columns,
)
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables, open_tables

# Each report's output columns, mapped to their business-facing headers.
DOWNLOAD_COLUMNS = {
    "channel": "유입채널",
    "customer_name": "고객명",
    "customer_id": "고객번호",
    "counsel_id": "상담번호",
    "customer_phone": "연락처",
    "plate": "차량번호",
    "vin": "차대번호",
    "insurance_end_dt": "새보험만기일",
    "premium": "보험료",
    "deal_at": "체결일자",
    "new_insurer": "새가입보험사",
    "old_insurer": "기존보험사",
    "credited": "실적인정여부",
    "subscription_type": "가입유형",
    "self_family": "본인가족계약여부",
    "status": "현재상태",
    "counsel_kind": "상담구분",
    "counsel_manager": "상담(체결)매니저",
    "member_manager": "딜러전담매니저",
    "manager_mismatch": "담당자상이",
    "member_name": "유치회원명",
    "member_login": "유치회원ID",
    "dealer_grade": "유치회원유형",
}
LEGACY_COLUMNS = {
    "channel": "영업채널",
    "customer_name": "고객명",
    "customer_id": "고객번호",
    "counsel_id": "상담번호",
    "customer_phone": "연락처",
    "plate": "차량번호",
    "vin": "차대번호",
    "insurance_end_date": "새보험만기일",
    "premium": "보험료",
    "deal_date": "체결일자",
    "new_insurer": "가입보험사",
    "subscription_type": "가입유형",
    "status": "현재상태",
    "counsel_kind": "상담구분",
    "counsel_manager": "상담(체결)매니저",
    "member_name": "유치회원명",
    "member_login": "유치회원ID",
}


def get_reportable_contracts(tables: Tables, policy: Policy = CURRENT) -> DataFrame:
    """Return one row per reportable contract, with its customer, member and manager."""
    signed_df = contracts(
        tables["counsel_application"], tables["counsel_status_log"], policy
    )
    return reportable_deals(signed_df, tables, policy)


def contract_download(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    grades: Grades = DEFINED_GRADES,
    policy: Policy = CURRENT,
    facts: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the contracts closed in a period for download, with customer PII masked.

    The output shows whether each vehicle earns sales credit, and whether the closing manager
    differs from the member's assigned manager. If ``facts`` points to the published contract
    facts, the period's months are read from that directory and the status log is not scanned.
    """
    tables = open_tables(spark, source)
    deals = reportable_deals(
        get_contracts_in_period(tables, period, policy, facts), tables, policy
    )
    deals = with_manager(deals, tables, "member_manager")
    vehicles = with_active_vehicles(deals, tables["counsel_vehicle"], policy)
    report_df = select_report_columns(
        with_insurer_names(vehicles, tables, policy),
        DOWNLOAD_COLUMNS,
        dealer_grade=dealer_grade(grades),
        **masked_customer_columns(),
    )
    sort_cols = [
        F.desc("deal_at"),
        F.asc("counsel_id"),
        F.asc("plate"),
        F.asc("premium"),
    ]
    return publish_table(report_df.orderBy(*sort_cols), out_dir, "contract_download")


def contract_report_legacy(spark: SparkSession, source: Source) -> DataFrame:
    """Build the legacy contract report, which is still in use.

    It has no period filter and drops rows with null flags. Contracts without a deal time are
    kept and sorted first.
    """
    tables = open_tables(spark, source)
    deals = get_reportable_contracts(tables, LEGACY)
    vehicles = with_active_vehicles(deals, tables["counsel_vehicle"], LEGACY)
    sorted_df = vehicles.orderBy(
        F.desc_nulls_first("deal_at"), "counsel_id", "counsel_vehicle_id"
    )
    return select_report_columns(sorted_df, LEGACY_COLUMNS)

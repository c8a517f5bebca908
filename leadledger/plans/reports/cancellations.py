"""Cancellation reports: one row per vehicle, latest cancellation first."""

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
from leadledger.functions.times import in_period
from leadledger.operators.credit import with_active_vehicles
from leadledger.operators.dictionary import with_insurer_names
from leadledger.operators.lifecycle import cancellations
from leadledger.operators.population import reportable_deals
from leadledger.plans.reports.layout import (
    masked_customer_columns,
    select_report_columns,
)
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables, open_tables

# Each report's output columns, mapped to their business-facing headers.
REPORT_COLUMNS = {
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
    "cancelled_date": "가입취소일자",
    "new_insurer": "가입보험사",
    "old_insurer": "기존보험사",
    "credited": "실적인정여부",
    "subscription_type": "가입유형",
    "self_family": "본인가족계약여부",
    "counsel_manager": "상담(체결)매니저",
    "member_name": "유치회원명",
    "member_login": "유치회원ID",
}
DOWNLOAD_COLUMNS = {
    "channel": "유입채널",
    "customer_name": "고객명",
    "customer_id": "고객번호",
    "counsel_id": "상담번호",
    "national_id": "주민번호",
    "customer_phone": "연락처",
    "plate": "차량번호",
    "vin": "차대번호",
    "insurance_end_dt": "새보험만기일",
    "premium": "보험료",
    "deal_at": "체결일자",
    "cancelled_at": "가입취소일자",
    "new_insurer": "새가입보험사",
    "old_insurer": "기존보험사",
    "credited": "실적인정여부",
    "subscription_type": "가입유형",
    "self_family": "본인가족계약여부",
    "counsel_manager": "상담(체결)매니저",
    "member_name": "유치회원명",
    "member_login": "유치회원ID",
    "dealer_grade": "유치회원유형",
}
LEGACY_COLUMNS = {
    "channel": "영업채널",
    "customer_name": "고객명",
    "customer_id": "고객번호",
    "counsel_id": "상담번호",
    "national_id": "주민번호",
    "customer_phone": "연락처",
    "plate": "차량번호",
    "vin": "차대번호",
    "insurance_end_date": "새보험만기일",
    "premium": "보험료",
    "deal_date": "체결일자",
    "cancelled_date": "가입취소일자",
    "new_insurer": "가입보험사",
    "subscription_type": "가입유형",
    "counsel_manager": "상담(체결)매니저",
    "member_name": "유치회원명",
    "member_login": "유치회원ID",
}


def get_cancelled_vehicles(tables: Tables, policy: Policy = CURRENT) -> DataFrame:
    """Return the reportable vehicles of currently cancelled counsels.

    By business rule, a cancelled deal is dated by its completion, never its payout-pending time.
    """
    cancelled_counsels = cancellations(
        tables["counsel_application"], tables["counsel_status_log"], policy
    )
    deals = cancelled_counsels.withColumn("deal_at", F.col("join_completed_at"))
    return with_active_vehicles(
        reportable_deals(deals, tables, policy), tables["counsel_vehicle"], policy
    )


def get_reportable_cancellations(
    tables: Tables, period: Period = ALL_TIME, policy: Policy = CURRENT
) -> DataFrame:
    """Return the base rows shared by the cancellation report and its download."""
    vehicles = get_cancelled_vehicles(tables, policy).filter(
        in_period("cancelled_at", period)
    )
    return with_insurer_names(vehicles, tables, policy)


def _sort_by_cancellation_desc(vehicles: DataFrame) -> DataFrame:
    return vehicles.orderBy(
        F.desc_nulls_last("cancelled_at"), "counsel_id", "counsel_vehicle_id"
    )


def cancellation_report(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    policy: Policy = CURRENT,
) -> DataFrame:
    """Return vehicles of counsels last cancelled in a period, with insurers and sales credit.

    Reinstated counsels and those with no logged cancellation are excluded.
    """
    vehicles = get_reportable_cancellations(open_tables(spark, source), period, policy)
    return select_report_columns(_sort_by_cancellation_desc(vehicles), REPORT_COLUMNS)


def cancellation_download(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    grades: Grades = DEFINED_GRADES,
    policy: Policy = CURRENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a period's cancellations for download, with customer PII masked."""
    vehicles = get_reportable_cancellations(open_tables(spark, source), period, policy)
    report_df = select_report_columns(
        vehicles,
        DOWNLOAD_COLUMNS,
        dealer_grade=dealer_grade(grades),
        **masked_customer_columns(),
    )
    sort_cols = [
        F.desc("cancelled_at"),
        F.asc("counsel_id"),
        F.asc("plate"),
        F.asc("premium"),
    ]
    return publish_table(
        report_df.orderBy(*sort_cols), out_dir, "cancellation_download"
    )


def cancellation_report_legacy(spark: SparkSession, source: Source) -> DataFrame:
    """Build the legacy cancellation report, which is still in use.

    It has no period filter and drops rows with null flags. Unlogged cancellations are kept and
    sorted last.
    """
    vehicles = get_cancelled_vehicles(open_tables(spark, source), LEGACY)
    return select_report_columns(_sort_by_cancellation_desc(vehicles), LEGACY_COLUMNS)

"""Daily pipeline that merges new counsel changes and publishes the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.config import ALL_TIME, COMPLETED_MAPPINGS, CURRENT, Mappings, Policy
from leadledger.functions.basics import total
from leadledger.functions.times import month_start
from leadledger.operators.frames import union_all
from leadledger.parallel import run_concurrently
from leadledger.plans.quality.integrity import check_foreign_keys, check_primary_keys
from leadledger.plans.reports.decisions import (
    open_decision_table,
    publish_final_verdicts,
)
from leadledger.plans.reports.export import build_current_reports
from leadledger.plans.warehouse.counsel_changes import CounselStore
from leadledger.sources import catalog
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables, open_tables

REPORT_TABLES = (
    catalog.COUNSELS,
    catalog.VEHICLES,
    catalog.STATUS_LOG,
    catalog.LEDGER,
    catalog.MEMBERS,
    catalog.CUSTOMERS,
    catalog.MANAGERS,
)

# Report name -> (date column to group by, amount column to sum) for its control totals.
CONTROL_COLUMNS = {
    "member_report": ("signed_up_at", "total_premium"),
    "contract_eligibility_report": ("deal_date", "premium"),
    "cancellation_report": ("cancelled_date", "premium"),
}


def _check_counsels(spark: SparkSession, tables: Tables, output_dir: str) -> None:
    """Write the counsel table's integrity findings and raise on null or duplicate primary keys.

    Orphan rows are expected, as child rows can arrive before their counsel. A duplicate counsel,
    however, would be double-counted in every report.
    """
    spec = catalog.COUNSELS
    key_stats = check_primary_keys(
        spark, tables, specs=[spec], out_dir=output_dir
    ).first()
    check_foreign_keys(
        spark, tables, specs=REPORT_TABLES, involving=spec.name, out_dir=output_dir
    )
    if key_stats.null_keys or key_stats.repeated_keys:
        raise ValueError(
            f"the counsel table's key is broken; see {output_dir}/key_findings"
        )


def daily_report_refresh(
    spark: SparkSession,
    source: Source,
    *,
    mappings: Mappings = COMPLETED_MAPPINGS,
    policy: Policy = CURRENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge new counsel changes, check integrity, and publish the three current reports.

    Returns each published report's monthly row count and premium. Safe to rerun after a failure
    at any stage: merged batches are skipped, and no report is ever partially published.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)
    store = CounselStore(spark, output_dir).start_from(tables["counsel_application"])
    store.catch_up(tables["counsel_extract"], one_by_one=False)
    merged_tables = tables.replacing(
        counsel_application=store.read().drop("extract_id")
    )
    _check_counsels(spark, merged_tables, output_dir)
    reports = build_current_reports(spark, merged_tables, ALL_TIME, mappings, policy)

    def publish_report(name: str) -> DataFrame:
        return publish_table(reports[name], output_dir, name)

    published_reports = run_concurrently(spark, publish_report, reports)
    if open_decision_table(spark, output_dir).exists():
        publish_final_verdicts(
            published_reports["contract_eligibility_report"], output_dir
        )
    amounts_df = union_all(
        published_reports[name].select(
            F.lit(name).alias("report"),
            month_start(date_col).alias("report_month"),
            F.col(amount_col).alias("amount"),
        )
        for name, (date_col, amount_col) in CONTROL_COLUMNS.items()
    )
    return amounts_df.groupBy("report", "report_month").agg(
        F.count("*").alias("row_count"), total("amount").alias("premium")
    )

"""Export reports as spreadsheet-compatible CSV files with Korean headers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadledger.config import (
    ALL_TIME,
    COMPLETED_MAPPINGS,
    CURRENT,
    Mappings,
    Period,
    Policy,
)
from leadledger.parallel import run_concurrently
from leadledger.plans.reports import cancellations, contracts, eligibility, members
from leadledger.sources import text
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.publishing import publish
from leadledger.sources.tables import Source, open_tables

HEADERS = {
    "member_report": members.REPORT_COLUMNS,
    "member_download": members.DOWNLOAD_COLUMNS,
    "member_report_legacy": members.LEGACY_COLUMNS,
    "contract_eligibility_report": eligibility.REPORT_COLUMNS,
    "contract_download": contracts.DOWNLOAD_COLUMNS,
    "contract_report_legacy": contracts.LEGACY_COLUMNS,
    "cancellation_report": cancellations.REPORT_COLUMNS,
    "cancellation_download": cancellations.DOWNLOAD_COLUMNS,
    "cancellation_report_legacy": cancellations.LEGACY_COLUMNS,
}


def build_current_reports(
    spark: SparkSession,
    source: Source,
    period: Period,
    mappings: Mappings,
    policy: Policy = CURRENT,
) -> dict[str, DataFrame]:
    """Build the three current reports, keyed by name."""
    tables = open_tables(spark, source)
    return {
        "member_report": members.member_report(spark, tables, policy=policy),
        "contract_eligibility_report": eligibility.contract_eligibility_report(
            spark, tables, period=period, mappings=mappings, policy=policy
        ),
        "cancellation_report": cancellations.cancellation_report(
            spark, tables, period=period, policy=policy
        ),
    }


def export_csv(
    df: DataFrame, output_dir: str, name: str, headers: Mapping[str, str]
) -> str:
    """Publish a DataFrame as CSV, overwriting any previous export, and return its directory.

    A column without an entry in ``headers`` keeps its own name.
    """
    csv_headers = [headers.get(column, column) for column in df.columns]
    write = partial(text.write_spreadsheet_csv, df, headers=csv_headers)
    return publish(df.sparkSession, output_dir, name, write)


def report_export(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    mappings: Mappings = COMPLETED_MAPPINGS,
    policy: Policy = CURRENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the three current reports as CSV, each to its own directory.

    Returns the cancellation report as read back from its files.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    reports = build_current_reports(spark, source, period, mappings, policy)

    def export_report(name: str) -> DataFrame:
        csv_dir = export_csv(reports[name], output_dir, f"{name}_csv", HEADERS[name])
        return text.read_csv(spark, csv_dir, reports[name].schema)

    return run_concurrently(spark, export_report, reports)["cancellation_report"]

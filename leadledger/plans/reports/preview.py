"""Preview the impact of proposed rule changes on the three current reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.config import COMPLETED_MAPPINGS, CURRENT, Mappings, Policy
from leadledger.functions.times import format_timestamp
from leadledger.operators.frames import union_all
from leadledger.parallel import run_concurrently
from leadledger.plans.reports import members
from leadledger.plans.reports.cancellations import (
    REPORT_COLUMNS,
    get_reportable_cancellations,
)
from leadledger.plans.reports.eligibility import contract_eligibility_report
from leadledger.plans.reports.layout import select_report_columns
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables, open_tables

# The unique key column of each report.
ROW_ID_COLUMNS = {
    "member_report": "member_id",
    "contract_eligibility_report": "counsel_vehicle_id",
    "cancellation_report": "counsel_vehicle_id",
}


def report_rule_change_preview(
    spark: SparkSession,
    source: Source,
    *,
    policy: Policy = CURRENT,
    mappings: Mappings = COMPLETED_MAPPINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the three reports under a proposed policy and diff them against the current ones.

    The reports are written under ``proposed`` with their key columns. The diff has one entry per
    ``added`` or ``removed`` row, and one per ``changed`` column with both values as strings.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)
    current = _build_reports_with_keys(spark, tables, CURRENT, mappings)
    proposed = _build_reports_with_keys(spark, tables, policy, mappings)

    def publish_and_diff(name: str) -> DataFrame:
        published = publish_table(proposed[name], output_dir, f"proposed/{name}")
        changes = _changes(current[name], published, ROW_ID_COLUMNS[name])
        return changes.select(F.lit(name).alias("report"), "*")

    return union_all(run_concurrently(spark, publish_and_diff, ROW_ID_COLUMNS).values())


def _build_reports_with_keys(
    spark: SparkSession, tables: Tables, policy: Policy, mappings: Mappings
) -> dict[str, DataFrame]:
    return {
        "member_report": select_report_columns(
            members.get_reportable_members(tables, policy),
            [*members.REPORT_COLUMNS, "member_id"],
        ),
        "contract_eligibility_report": contract_eligibility_report(
            spark, tables, mappings=mappings, policy=policy
        ),
        "cancellation_report": select_report_columns(
            get_reportable_cancellations(tables, policy=policy),
            [*REPORT_COLUMNS, "counsel_vehicle_id"],
        ),
    }


def _changes(current: DataFrame, proposed: DataFrame, key_column: str) -> DataFrame:
    """Diff two reports by column, comparing whole rows first so only changed rows are exploded."""
    string_columns = [
        (
            format_timestamp(name)
            if dtype == "timestamp_ntz"
            else F.col(name).cast("string")
        )
        for name, dtype in current.dtypes
    ]
    old, new = (
        df.select(
            F.col(key_column).alias("row_id"),
            F.array(*string_columns).alias(value_column),
        )
        for value_column, df in (
            ("current_value", current),
            ("proposed_value", proposed),
        )
    )
    before = F.col("current_value")
    after = F.col("proposed_value")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    cells = F.arrays_zip(F.lit(current.columns).alias("column_name"), before, after)

    def is_changed(cell: Column) -> Column:
        return ~cell["current_value"].eqNullSafe(cell["proposed_value"])

    return (
        old.join(new, "row_id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "row_id",
            change_kind.alias("change_kind"),
            F.inline_outer(F.filter(cells, is_changed)),
        )
        .select("row_id", "column_name", "change_kind", before, after)
    )

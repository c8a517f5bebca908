"""Column selection and formatting shared by the reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions import labels
from leadledger.functions.masking import mask_name, mask_number
from leadledger.functions.times import format_date
from leadledger.operators.credit import is_credited
from leadledger.operators.population import managers_differ

# Derived column expressions shared by all reports. Other columns pass through unchanged.
_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "cancelled_date": lambda: format_date("cancelled_at"),
    "channel": labels.channel_label,
    "counsel_kind": labels.counsel_kind_label,
    "credited": lambda: labels.yes_no(is_credited()),
    "customer_phone": lambda: labels.to_spreadsheet_text("customer_phone"),
    "deal_date": lambda: format_date("deal_at"),
    "dealer_sub_type": labels.dealer_sub_type_label,
    "insurance_end_date": lambda: format_date("insurance_end_dt"),
    "manager_mismatch": lambda: labels.yes_no(managers_differ()),
    "membership": labels.membership_label,
    # Null placeholder: the reports have a national id column, but the source does not supply it.
    "national_id": lambda: F.lit(None).cast("string"),
    "new_insurer": lambda: labels.insurer_label("join_insurer_code"),
    "old_insurer": lambda: labels.insurer_label("exist_insurer_code"),
    "self_family": lambda: labels.yes_no("is_self_family_contract"),
    "status": labels.status_label,
    "withdrawn": lambda: labels.yes_no("member_withdrawn"),
}


def select_report_columns(
    df: DataFrame, columns: Iterable[str], **overrides: Column
) -> DataFrame:
    """Select a report's columns, using ``overrides`` for report-specific expressions."""
    # Preserve insurer labels that a policy has already resolved.
    resolved_columns = {"new_insurer", "old_insurer"}.intersection(df.columns)

    def resolve_column(name: str) -> Column | str:
        if name in overrides:
            return overrides[name].alias(name)
        return (
            _DERIVED_COLUMNS[name]().alias(name)
            if name in _DERIVED_COLUMNS.keys() - resolved_columns
            else name
        )

    return df.select(*map(resolve_column, columns))


def masked_customer_columns() -> dict[str, Column]:
    """Return the masked customer name and phone columns used in downloads."""
    return {
        "customer_name": mask_name("customer_name"),
        "customer_phone": mask_number("customer_phone"),
    }

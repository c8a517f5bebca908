"""Column expressions that map stored codes and flags to report labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger import codes
from leadledger.config import Grade, Grades, Mappings, MemberType
from leadledger.functions.basics import ColumnOrName, as_column, case_when, lookup


def yes_no(flag: ColumnOrName) -> Column:
    """Return ``Y`` if a flag is true, and ``N`` if it is false or null."""
    return F.when(as_column(flag), "Y").otherwise("N")


def channel_label(code: ColumnOrName = "channel_path") -> Column:
    """Return the sales channel label; unknown codes and nulls map to "other"."""
    return lookup(code, codes.CHANNEL_LABELS, codes.OTHER_CHANNEL_LABEL)


def insurer_label(code: ColumnOrName) -> Column:
    """Return the insurer name; unknown codes and nulls pass through unchanged."""
    return lookup(code, codes.INSURER_LABELS, as_column(code))


def status_label(code: ColumnOrName = "counsel_status") -> Column:
    """Return the label of a signed status; other codes pass through unchanged."""
    return lookup(code, codes.STATUS_LABELS, as_column(code))


def counsel_kind_label(is_renewal: ColumnOrName = "is_renewal") -> Column:
    """Label a counsel as renewal or new business from its flag, even if the channel disagrees."""
    return F.when(as_column(is_renewal), codes.RENEWAL_LABEL).otherwise(
        codes.NEW_BUSINESS_LABEL
    )


def membership_label(is_associate: ColumnOrName = "is_associate") -> Column:
    """Return the associate or full membership label."""
    associate_label = F.when(as_column(is_associate), codes.ASSOCIATE_MEMBER_LABEL)
    return associate_label.otherwise(codes.FULL_MEMBER_LABEL)


def dealer_sub_type_label() -> Column:
    """Label a new-car dealer as imported, domestic or unclassified; null for other members."""
    label = lookup(
        "business_sub_type",
        codes.DEALER_SUB_TYPE_LABELS,
        codes.UNCLASSIFIED_DEALER_LABEL,
    )
    return F.when(F.col("business_type") == codes.NEW_CAR_DEALER, label)


def _lookup_member_attribute(
    rows: Sequence[MemberType | Grade], attribute: str
) -> Column:
    """Look up a mapping attribute by the member's type and sub-type; null if no row matches."""

    def matches(row: MemberType | Grade) -> Column:
        same_type = F.col("business_type") == row.business_type
        if row.sub_type is None:
            return same_type
        return same_type & (F.col("business_sub_type") == row.sub_type)

    return case_when((matches(row), getattr(row, attribute)) for row in rows)


def member_type_label(mappings: Mappings) -> Column:
    """Return the member type label, falling back to the raw business type if unmapped."""
    return F.coalesce(
        _lookup_member_attribute(mappings.member_types, "label"), "business_type"
    )


def member_type_is_eligible(mappings: Mappings) -> Column:
    """Return whether the member's type is eligible, or null if it is unmapped."""
    return _lookup_member_attribute(mappings.member_types, "eligible").cast("boolean")


def dealer_grade(grades: Grades) -> Column:
    """Return the member's dealer grade, or null if none is defined."""
    return _lookup_member_attribute(grades.rows, "label").cast("string")


def to_spreadsheet_text(value: ColumnOrName) -> Column:
    """Format a value as ``="value"`` so spreadsheets keep leading zeros. Nulls are preserved."""
    return F.concat(F.lit('="'), value, F.lit('"'))

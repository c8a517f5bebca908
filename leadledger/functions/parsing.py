"""Parse strings exported by the operational database into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
)

from leadledger.functions.basics import ColumnOrName, as_column

# Spark's casts accept "2026-01" as a date and "yes" as a boolean, so validate the format first.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = _DATE + r" \d{2}:\d{2}:\d{2}"
_FRACTION = r"(\.\d{1,6})?"

# Sentinel values that the database writes for unset dates and timestamps.
_ZERO_DATE = "0000-00-00"
_ZERO_TIME = "0000-00-00 00:00:00"


def parse_text(
    text: ColumnOrName, data_type: DataType, allow_fraction: bool = False
) -> Column:
    """Parse a string as a boolean (0 or 1), date, ``timestamp_ntz`` or integer; null if invalid.

    Surrounding spaces are ignored. Fractional seconds are accepted only with ``allow_fraction``.
    """
    trimmed = F.trim(text)
    match data_type:
        case BooleanType():
            well_formed = trimmed.isin("0", "1")
        case DateType():
            well_formed = trimmed.rlike(rf"^{_DATE}\z")
        case TimestampNTZType():
            well_formed = trimmed.rlike(
                rf"^{_TIME}{_FRACTION if allow_fraction else ''}\z"
            )
        case IntegralType():
            well_formed = trimmed.rlike(r"^-?\d+\z")
        case _:
            raise TypeError(f"no text form is defined for {data_type.simpleString()}")
    return F.when(well_formed, trimmed.try_cast(data_type))


def is_null_like(
    text: ColumnOrName, data_type: DataType, allow_fraction: bool = False
) -> Column:
    """Return whether a string is null, blank, or the zero-date sentinel for its type."""
    null_values = [""]
    if isinstance(data_type, DateType):
        null_values += [_ZERO_DATE]
    elif isinstance(data_type, TimestampNTZType):
        null_values += (
            [_ZERO_TIME, f"{_ZERO_TIME}.000000"] if allow_fraction else [_ZERO_TIME]
        )
    return as_column(text).isNull() | F.trim(text).isin(null_values)

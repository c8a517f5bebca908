"""Column expressions for dates and timezone-naive timestamps.

Several Spark functions convert ``timestamp_ntz`` values through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.config import Period
from leadledger.functions.basics import ColumnOrName, as_column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def in_period(time: ColumnOrName, period: Period) -> Column:
    """Return whether a timestamp is within the half-open period, or null for null input."""
    time = as_column(time)
    return (time >= timestamp_ntz_literal(period.start)) & (
        time < timestamp_ntz_literal(period.end)
    )


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def in_dates(time: ColumnOrName, dates: Iterable[date]) -> Column:
    """Return whether a timestamp falls on one of the given dates. Scales to thousands of dates."""
    date_array = F.split(F.lit(",".join(map(str, dates))), ",").cast("array<date>")
    return F.array_contains(date_array, day_of(time))


def month_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def format_date(time: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return day_of(time).cast("string")


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = as_column(time).cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, 26, "0")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.call_function(
        "div",
        as_column(time) - timestamp_ntz_literal(datetime.min),
        interval_literal(width),
    )


def explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per month between two month-start dates, inclusive."""
    start = as_column(start)
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end))
    return F.explode(F.transform(offsets, lambda offset: F.add_months(start, offset)))


def explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    start = as_column(start)
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.explode(F.transform(offsets, lambda offset: F.date_add(start, offset)))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

"""Predicates, lookups and aggregates, with the null handling that the business expects."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A distinct-count sketch with 2^14 registers uses at most 16 kB, with about 0.8% relative error.
SKETCH_PRECISION = 14


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(flag: ColumnOrName) -> Column:
    """Test a flag, treating null as false. Unlike ``coalesce``, this is pushed down to Parquet."""
    return as_column(flag).eqNullSafe(True)


def is_live(delete_flag: ColumnOrName = "is_deleted", strict: bool = False) -> Column:
    """Return whether a row is not soft-deleted. A null flag counts as live unless ``strict``."""
    return as_column(delete_flag).eqNullSafe(False) if strict else ~is_true(delete_flag)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; an empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Test for a case-insensitive substring match. Only ``_`` and ``%`` are special characters."""
    return as_column(text).ilike("%" + pattern.replace("\\", "\\\\") + "%")


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the first matching value, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def lookup(
    code: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a code in a small mapping, falling back to ``default``."""
    code = as_column(code)
    return case_when(((code == key, value) for key, value in mapping.items()), default)


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 instead of null."""
    return coalesce_zero(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )

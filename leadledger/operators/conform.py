"""Conform raw rows to the warehouse schema."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.functions.parsing import parse_text, is_null_like
from leadledger.operators.frames import with_column_once
from leadledger.sources.catalog import TEXT, TableSpec


class ConformedRows(NamedTuple):
    """Typed and raw versions of the same rows, both with ``bad_columns`` (null for valid rows)."""

    typed: DataFrame
    raw: DataFrame

    def valid(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        return self.typed.filter(F.col("bad_columns").isNull()).drop("bad_columns")

    def invalid(self) -> DataFrame:
        """Return the raw rows that failed validation, with the names of their invalid columns."""
        return self.raw.filter(F.col("bad_columns").isNotNull())


def conform(
    raw: DataFrame,
    spec: TableSpec,
    never_null: Collection[str] = (),
    fractions: bool = False,
) -> ConformedRows:
    """Cast the columns in ``spec`` to their declared types; other columns pass through.

    A column is invalid if it cannot be parsed, or if it is in ``never_null`` and is null after
    casting. Null flags are never filled, since reports handle them differently. A column added to
    the source schema later may be missing, in which case it is set to null.

    Args:
        fractions: Whether timestamps may have fractional seconds.
    """
    raw_types = {field.name: field.dataType for field in raw.schema}
    cast_exprs: dict[str, Column] = {}
    may_be_null: dict[str, Column] = {}
    for field in spec.fields:
        name, raw_type = field.name, raw_types.get(field.name)
        if raw_type is None and not field.added_later:
            raise ValueError(f"the rows for {spec.name} lack the column {name}")
        if raw_type is None:
            cast_exprs[name], may_be_null[name] = F.lit(None).cast(field.type), F.lit(
                True
            )
        elif raw_type == TEXT and field.type != TEXT:
            cast_exprs[name] = parse_text(name, field.type, fractions)
            may_be_null[name] = is_null_like(name, field.type, fractions)
        elif raw_type != field.type or name in never_null:
            cast_exprs[name], may_be_null[name] = F.col(name).try_cast(
                field.type
            ), F.isnull(name)

    def is_invalid(name: str) -> Column:
        is_null = F.isnull(f"_typed.{name}")
        return is_null if name in never_null else is_null & ~may_be_null[name]

    parsed = F.struct(*(expr.alias(name) for name, expr in cast_exprs.items()))
    bad_columns = F.concat_ws(
        ",", *(F.when(is_invalid(name), name) for name in sorted(cast_exprs))
    )
    validated = with_column_once(raw, "_typed", parsed).withColumn(
        "bad_columns", F.nullif(bad_columns, F.lit(""))
    )
    typed = validated.withColumns(
        {name: F.col(f"_typed.{name}") for name in cast_exprs}
    )
    return ConformedRows(typed.drop("_typed"), validated.drop("_typed"))

"""Parse insurer quotes from estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadledger.functions.quotes import (
    json_object_entries,
    extract_quotes,
    sanitize_json,
)
from leadledger.operators.frames import with_column_once


def with_sorted_quotes(estimates: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``estimate_id``, the given columns and ``quotes``, cheapest first."""
    return (
        estimates.select("estimate_id", *columns, "insurer_amounts")
        .transform(with_column_once, "json", sanitize_json("insurer_amounts"))
        .transform(with_column_once, "entries", json_object_entries("json"))
        .transform(with_column_once, "quotes", extract_quotes("entries"))
        .drop("insurer_amounts", "json", "entries")
        .distinct()
    )

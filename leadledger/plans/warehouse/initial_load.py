"""Initial load of the operational database's text dumps into typed warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadledger.operators.conform import conform
from leadledger.operators.frames import aggregate_column_metrics, union_all
from leadledger.parallel import run_concurrently
from leadledger.sources import files, text
from leadledger.sources.appending import MONTH_COLUMN, with_month
from leadledger.sources.catalog import (
    BIGINT,
    DATE,
    EXPORTED_AS_TEXT,
    BOOLEAN,
    SOURCE_TABLES,
    TEXT,
    TIME,
    Field,
    TableSpec,
)
from leadledger.sources.publishing import publish
from leadledger.sources.store import StoredTable

# Control total name -> (applicable column types, aggregate SQL template, result type).
CONTROL_TOTALS = {
    "text_length": ([TEXT], "coalesce(sum(length({})), 0)", BIGINT),
    "true_count": ([BOOLEAN], "count_if({})", BIGINT),
    "latest": ([DATE, TIME], "max({})", TIME),
}


def read_dump(spark: SparkSession, dump_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's CSV or JSON dump and cast it to the schema. Columns may be in any order.

    The migration must be lossless, so an unparseable value fails the job.
    """
    types = {
        field.name: field.type
        for field in spec.fields
        if field.type not in EXPORTED_AS_TEXT
    }
    if files.glob_paths(spark, f"{dump_dir}/*.json*"):
        columns, read = (
            text.read_json_names(spark, dump_dir) or spec.columns,
            text.read_json_lines,
        )
    else:
        columns, read = text.read_headers(spark, dump_dir), partial(
            text.read_csv, check_headers=True
        )
    raw_df = read(
        spark,
        dump_dir,
        StructType([StructField(c, types.get(c, TEXT)) for c in columns]),
    )
    typed_df = conform(raw_df, spec, fractions=True).typed
    error_msg = F.format_string(
        f"{spec.name} row %s has unreadable %s", spec.key, "bad_columns"
    )
    validated_df = typed_df.filter(
        F.assert_true(F.col("bad_columns").isNull(), error_msg).isNull()
    )
    return validated_df.select(*spec.columns)


def compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute per-column control totals for reconciliation with the source database."""

    def build_agg_exprs(field: Field) -> dict[str, str]:
        return {
            name: f"cast({agg_sql if field.type in types else 'NULL'} AS {result_type.simpleString()})"
            for name, (types, agg_sql, result_type) in CONTROL_TOTALS.items()
        }

    return aggregate_column_metrics(
        df, spec.name, {field.name: build_agg_exprs(field) for field in spec.fields}
    )


def warehouse_initial_load(
    spark: SparkSession,
    source: str,
    *,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    table_names: Mapping[str, str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the dumps in ``<source>/<table>`` into the warehouse and return control totals.

    A dump is either JSON Lines (``*.json``, with all columns in every record) or CSV. Prefer JSON
    for large tables, as each CSV file is read by a single task. ``*.json.gz`` files are much
    smaller but are not splittable either, so export many files.

    Booleans are dumped as 0 or 1, dates and timestamps as strings. All rows are kept, including
    duplicates. A rerun overwrites the tables. Totals are computed from the written data.
    ``table_names`` overrides the dump name for a table, e.g. ``{"policyholder": "customer"}``.
    """
    output_dir = files.resolve_output_dir(spark, out_dir)

    def load_table(spec: TableSpec) -> DataFrame:
        df = read_dump(
            spark, f"{source}/{(table_names or {}).get(spec.name, spec.name)}", spec
        )
        write_args = (with_month(df), MONTH_COLUMN) if spec.insert_only else (df,)
        path = publish(
            spark,
            output_dir,
            spec.name,
            lambda staging_dir: StoredTable(spark, staging_dir).replace(*write_args),
        )
        return compute_control_totals(StoredTable(spark, path).read(), spec)

    return union_all(run_concurrently(spark, load_table, specs).values())

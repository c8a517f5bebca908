"""Checks for primary key, foreign key and column constraints the warehouse does not enforce.

All rows are checked, including soft-deleted rows and duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import SKETCH_PRECISION, total
from leadledger.operators.frames import (
    create_literal_df,
    aggregate_column_metrics,
    union_all,
)
from leadledger.sources.catalog import SOURCE_TABLES, Field, TableSpec
from leadledger.sources.files import materialize
from leadledger.sources.publishing import publish_table
from leadledger.sources.tables import Source, Tables, open_tables

# Allowed values for the source schema's enum columns, keyed by table and column.
DECLARED_VALUES = {
    "counsel_vehicle": {"registration_type": ("NEW_CAR", "USED_CAR", "RENEWAL")},
    "ad_point_transactions": {
        "type": ("ACCUMULATE", "WITHDRAW"),
        "status": ("PENDING", "COMPLETED", "REJECTED"),
        "source": ("SYSTEM", "EVENT"),
    },
    "comparison_request": {
        "request_status": ("WAITING", "PROCESSING", "COMPLETED", "CANCEL")
    },
    "manager": {"employment_status": ("EMPLOYED", "ON_LEAVE", "RESIGNED")},
    "comparison_request_vehicle": {"owner_type": ("INDIVIDUAL", "CORPORATE")},
}

_FOREIGN_KEY_ID_COLUMNS = ["child_table", "child_column", "parent_table"]


def check_primary_keys(
    spark: SparkSession,
    source: Source,
    *,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    out_dir: str | None = None,
) -> DataFrame:
    """Count null and duplicate keys per table, distinguishing exact duplicates from conflicts.

    Violations are written to the ``key_findings`` table. Rows are compared by a 64-bit hash of
    all their columns, so only keys and hashes are shuffled.
    """
    tables = open_tables(spark, source)
    key, row_count = F.col("key"), F.col("row_count")
    table_names = create_literal_df(
        spark, ["table", "table_name"], enumerate(spec.name for spec in specs)
    )
    row_hashes = union_all(
        tables[spec.name].select(
            F.lit(table_id).alias("table"),
            F.col(spec.key).alias("key"),
            _row_hash(spec).alias("content"),
        )
        for table_id, spec in enumerate(specs)
    )
    has_conflict = key.isNotNull() & (F.min("content") != F.max("content"))
    is_violation = key.isNull() | (row_count > 1)
    # Aggregate each table's valid keys into one row so only violations are stored individually.
    key_summary = materialize(
        row_hashes.groupBy("table", "key")
        .agg(F.count("*").alias("row_count"), has_conflict.alias("conflicting"))
        .withColumns({"offends": is_violation, "key": F.when(is_violation, key)})
        .groupBy("table", "offends", "key", "conflicting")
        .agg(F.sum(row_count).alias("row_count")),
        "key-tally",
    )
    violations = key_summary.filter("offends").join(table_names, "table")
    findings = violations.select("table_name", key, row_count, "conflicting")
    publish_table(findings, out_dir, "key_findings")

    counts = key_summary.groupBy("table").agg(
        F.sum(row_count).alias("row_count"),
        total(row_count, F.col("offends") & key.isNull()).alias("null_keys"),
        F.count(key).alias("repeated_keys"),
        total(row_count - 1, key.isNotNull()).alias("surplus_rows"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )
    return table_names.join(counts, "table", "left").drop("table").fillna(0)


def _row_hash(spec: TableSpec) -> Column:
    """Hash all columns of a row, adding null indicators because Spark's hashes skip nulls."""
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in spec.columns)
    return F.expr(f"xxhash64({hash_args})")


def check_foreign_keys(
    spark: SparkSession,
    source: Source,
    *,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    involving: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Count orphan rows per foreign key, optionally only for keys ``involving`` one table.

    Each orphan's foreign key, row ID and missing value are written to the ``link_findings`` table.
    Only distinct foreign key values are looked up; rows are then joined to just the missing values.
    """
    tables = open_tables(spark, source)
    specs_by_name = {spec.name: spec for spec in specs}
    foreign_keys = [
        (spec, field)
        for spec in specs
        for field in spec.fields
        if field.parent in specs_by_name
        and involving in (None, spec.name, field.parent)
    ]
    if not foreign_keys:
        raise ValueError("there is no link between the chosen tables")
    # Shuffle foreign keys and parent tables as compact integer IDs; join their names at the end.
    parent_tables = sorted({field.parent for _, field in foreign_keys})
    fk_names = create_literal_df(
        spark,
        ["link", *_FOREIGN_KEY_ID_COLUMNS],
        [
            (fk_id, spec.name, field.name, field.parent)
            for fk_id, (spec, field) in enumerate(foreign_keys)
        ],
    )
    fk_values = _extract_foreign_key_values(tables, foreign_keys, parent_tables)
    parent_keys = union_all(
        tables[name].select(
            F.lit(parent_id).alias("parent"),
            F.col(specs_by_name[name].key).alias("value"),
        )
        for parent_id, name in enumerate(parent_tables)
    ).distinct()

    missing_value = F.col("missing_value")
    fk_summary = materialize(
        fk_values.groupBy("link", "parent", "value")
        .agg(F.count("*").alias("rows"))
        .join(parent_keys.withColumn("found", F.lit(True)), ["parent", "value"], "left")
        .groupBy(
            "link",
            F.when(F.col("found").isNull(), F.col("value")).alias("missing_value"),
        )
        .agg(F.sum("rows").alias("rows")),
        "link-tally",
    )
    orphans = fk_values.withColumnRenamed("value", "missing_value").join(
        fk_summary, ["link", "missing_value"], "left_semi"
    )
    findings = orphans.join(fk_names, "link").select(
        *_FOREIGN_KEY_ID_COLUMNS, "row_id", missing_value
    )
    publish_table(findings, out_dir, "link_findings")

    counts = fk_summary.groupBy("link").agg(
        F.sum("rows").alias("linked_rows"),
        total("rows", missing_value.isNotNull()).alias("orphan_rows"),
        F.count(missing_value).alias("orphan_values"),
    )
    return fk_names.join(counts, "link", "left").drop("link").fillna(0)


def _extract_foreign_key_values(
    tables: Tables,
    foreign_keys: Sequence[tuple[TableSpec, Field]],
    parent_tables: Sequence[str],
) -> DataFrame:
    """Return one row per child row and non-null foreign key, scanning each table once."""
    structs_by_table: dict[TableSpec, list[Column]] = {}
    for fk_id, (spec, field) in enumerate(foreign_keys):
        structs_by_table.setdefault(spec, []).append(
            F.struct(
                F.lit(fk_id).alias("link"),
                F.lit(parent_tables.index(field.parent)).alias("parent"),
                F.col(field.name).alias("value"),
            )
        )
    return union_all(
        tables[spec.name].select(
            F.col(spec.key).alias("row_id"), F.inline(F.array(*structs))
        )
        for spec, structs in structs_by_table.items()
    ).filter(F.col("value").isNotNull())


def check_column_domains(
    spark: SparkSession,
    source: Source,
    *,
    allowed_values: Mapping[str, Mapping[str, Sequence[str]]] = DECLARED_VALUES,
) -> DataFrame:
    """Return enum column values outside the allowed set, with their row counts."""
    tables = open_tables(spark, source)

    def unpivot_invalid_values(
        table: str, domains: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        invalid_value_cols = [
            F.when(
                ~F.col(column).isin(list(allowed)), F.col(column).cast("string")
            ).alias(column)
            for column, allowed in domains.items()
        ]
        table_name = F.lit(table).alias("table_name")
        return tables[table].unpivot(
            [table_name], invalid_value_cols, "column_name", "bad_value"
        )

    return (
        union_all(
            unpivot_invalid_values(table, domains)
            for table, domains in allowed_values.items()
        )
        .filter(F.col("bad_value").isNotNull())
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def check_required_columns(
    spark: SparkSession, source: Source, *, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Count nulls in each NOT NULL column and report the lowest key among the failing rows."""
    tables = open_tables(spark, source)

    def compute_null_metrics(spec: TableSpec) -> DataFrame:
        metrics = {"first_bad_id": f"min(`{spec.key}`) FILTER (WHERE {{}} IS NULL)"}
        metrics_by_column = {
            field.name: metrics for field in spec.fields if field.required
        }
        return aggregate_column_metrics(tables[spec.name], spec.name, metrics_by_column)

    return union_all(map(compute_null_metrics, specs)).withColumn(
        "passed", F.col("null_count") == 0
    )


def approx_column_profile(
    spark: SparkSession, source: Source, *, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Compute the exact null count and approximate distinct count of every column.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    tables = open_tables(spark, source)
    # HLL sketches support few input types and skip empty strings, so hash each value first.
    sketch_expr = (
        f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_PRECISION})"
    )
    metrics = {"approx_distinct": f"hll_sketch_estimate({sketch_expr})"}
    return union_all(
        aggregate_column_metrics(
            tables[spec.name], spec.name, dict.fromkeys(spec.columns, metrics)
        )
        for spec in specs
    )

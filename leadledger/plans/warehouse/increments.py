"""Incremental loads of rows inserted or updated since each table's high-water mark (HWM).

The HWM is committed atomically with the rows it covers, so a failure cannot leave them out of sync.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import case_when
from leadledger.functions.times import day_of, timestamp_ntz_literal
from leadledger.operators.frames import union_all
from leadledger.parallel import run_concurrently
from leadledger.sources.appending import (
    append_new_rows,
    high_water_mark,
    build_high_water_mark_metadata,
)
from leadledger.sources.catalog import COUNSELS, SOURCE_TABLES, TableSpec
from leadledger.sources.files import resolve_output_dir
from leadledger.sources.store import StoredTable
from leadledger.sources.tables import Source, open_tables


def incremental_append(
    spark: SparkSession,
    source: Source,
    *,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    late_days: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append new rows to the insert-only tables and return daily totals of the stored rows.

    Existing rows are skipped, so runs may overlap or repeat. By default every source row is
    checked, so late-arriving rows are never missed. ``late_days`` sets a lookback window: rows
    created more than that many days before the high-water mark are not read.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)

    def load_table(spec: TableSpec) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{spec.name}")
        df = tables[spec.name]
        if late_days is not None and (hwm := high_water_mark(table)):
            df = df.filter(
                F.col("created_at")
                >= timestamp_ntz_literal(hwm - timedelta(days=late_days))
            )
        append_new_rows(table, df, spec.key, whole_days=True)
        return table.read().select(
            F.lit(spec.name).alias("table_name"),
            day_of("created_at").alias("created_on"),
            F.col(spec.key).alias("id"),
        )

    loaded_dfs = run_concurrently(
        spark, load_table, [spec for spec in specs if spec.insert_only]
    )
    return (
        union_all(loaded_dfs.values())
        .groupBy("table_name", "created_on")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _change_time(spec: TableSpec) -> Column:
    return F.coalesce(spec.updated_at, "created_at")


def incremental_sync(
    spark: SparkSession,
    source: Source,
    *,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    compact: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert rows changed since the high-water mark into the warehouse's updatable tables.

    Tables with no high-water mark or no enforced primary key get a full load. Counsels are skipped
    because they are loaded from extracts. Returns the ingested and total row counts per table.

    Only changes are written (merge-on-read). ``compact`` rewrites the tables.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)

    def sync_table(spec: TableSpec) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{spec.name}")
        df = tables[spec.name]
        hwm = high_water_mark(table) if spec.has_primary_key else None
        # A new row's update timestamp can be earlier than its creation timestamp.
        modified_at = F.greatest(spec.updated_at, "created_at")
        if hwm:
            df = df.filter(modified_at >= timestamp_ntz_literal(hwm))
        ingested_count, max_modified_at = df.agg(
            F.count("*"), F.max(modified_at)
        ).first()
        if hwm:
            table.upsert(
                df,
                [spec.key],
                notes=build_high_water_mark_metadata(table, max_modified_at),
            )
        else:
            table.replace(
                df, notes=build_high_water_mark_metadata(table, max_modified_at)
            )
        if compact:
            table.compact()
        return table.read().select(
            F.lit(spec.name).alias("table_name"),
            F.lit(ingested_count).cast("long").alias("rows_taken"),
            F.count("*").alias("row_count"),
            F.max(_change_time(spec)).alias("latest_change"),
        )

    specs_to_sync = [
        spec for spec in specs if not spec.insert_only and spec != COUNSELS
    ]
    return union_all(run_concurrently(spark, sync_table, specs_to_sync).values())


def incremental_change_capture(
    spark: SparkSession,
    source: Source,
    *,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    first_mark: datetime = datetime.min,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish and return each updatable table's changes at or after its high-water mark.

    Full rows are appended to ``<name>_changes``, whose high-water mark advances to their latest
    change time. Rows changed exactly at the high-water mark are returned again, because an unseen
    row may share that timestamp, but are stored only once.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_dir(spark, out_dir)

    def capture_changes(spec: TableSpec) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{spec.name}_changes")
        hwm = high_water_mark(table) or first_mark
        changed_at = _change_time(spec)
        changed_df = tables[spec.name].filter(changed_at >= timestamp_ntz_literal(hwm))
        next_hwm = changed_df.agg(F.max(changed_at)).first()[0] or hwm
        new_df = changed_df
        if table.exists():
            is_at_hwm = changed_at == timestamp_ntz_literal(hwm)
            new_at_hwm_df = changed_df.filter(is_at_hwm).exceptAll(
                table.read().filter(is_at_hwm)
            )
            new_df = changed_df.filter(~is_at_hwm).unionByName(new_at_hwm_df)
        table.append(new_df, notes=build_high_water_mark_metadata(table, next_hwm))

        is_delete = F.col(spec.delete_flag) if spec.delete_flag else F.lit(False)
        is_insert = F.col("created_at") >= timestamp_ntz_literal(hwm)
        return changed_df.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_id"),
            changed_at.alias("changed_at"),
            case_when([(is_delete, "delete"), (is_insert, "insert")], "update").alias(
                "change_kind"
            ),
            timestamp_ntz_literal(next_hwm).alias("next_mark"),
        )

    updatable_specs = [spec for spec in specs if not spec.insert_only]
    return union_all(run_concurrently(spark, capture_changes, updatable_specs).values())

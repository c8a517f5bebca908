"""Code table jobs: point-in-time label lookups, hierarchy paths, and hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions.basics import total
from leadledger.functions.times import day_of
from leadledger.operators.chains import ancestors, resolve_chains
from leadledger.operators.dictionary import with_dictionary_label
from leadledger.plans.reports.members import member_results
from leadledger.sources.tables import Source, open_tables

# Maps each output label column to its code group and source code column.
COUNSEL_LABELS = {
    "channel_label": ("CHANNEL_PATH", "channel_path"),
    "status_label": ("COUNSEL_STATUS", "counsel_status"),
    "insurer_label": ("INSURER", "join_insurer_code"),
}
SALES_CHANNEL_GROUP = "SALES_CHANNEL"
PATH_SEPARATOR = " > "


def dictionary_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each counsel's channel, status and insurer labels as of its creation date."""
    tables = open_tables(spark, source)
    counsels = tables["counsel_application"]
    created_date = day_of("created_at")
    for name, (group, code) in COUNSEL_LABELS.items():
        counsels = with_dictionary_label(
            counsels,
            tables["common_code"],
            name=name,
            group=group,
            code=code,
            day=created_date,
        )
    return counsels.select("counsel_id", *COUNSEL_LABELS)


def code_tree_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Build each code's path from its root and validate its stored depth.

    The table has no enforced primary key, so ids are deduplicated using each column's minimum.
    """
    code_entries = (
        open_tables(spark, source)["common_code"]
        .filter(F.col("code_id").isNotNull())
        .groupBy("code_id")
        .agg(
            F.min("parent_code_id").alias("parent_code_id"),
            F.coalesce(F.min("common_code_name"), F.lit("")).alias("name"),
            F.min("code_depth").alias("stored_depth"),
        )
    )
    chains = resolve_chains(
        code_entries, "code_id", "parent_code_id", label=F.col("name")
    )
    # A root is at depth 1 in the code table.
    depth = F.col("depth") + 1
    return chains.join(code_entries, "code_id").select(
        "code_id",
        "outcome",
        F.col("root_id").alias("root_code_id"),
        depth.alias("depth"),
        F.array_join("path", PATH_SEPARATOR).alias("path"),
        F.when(depth.isNotNull(), depth.eqNullSafe(F.col("stored_depth"))).alias(
            "depth_matches"
        ),
    )


def sales_channel_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reportable members, deals and premium per sales channel, including descendants.

    Members are pre-aggregated by channel, so only those totals are joined to the hierarchy.
    """
    tables = open_tables(spark, source)
    sales_channels = (
        tables["common_code"]
        .filter(
            (F.col("group_code") == SALES_CHANNEL_GROUP) & F.col("code_id").isNotNull()
        )
        .groupBy(F.col("code_id").alias("sales_channel_id"))
        .agg(F.min("parent_code_id").alias("parent_id"))
    )
    direct_totals = (
        member_results(tables)
        .groupBy("sales_channel_id")
        .agg(
            F.count("*").alias("members"),
            F.sum("deal_count").alias("deals"),
            F.sum("total_premium").alias("premium"),
        )
    )
    is_direct = F.col("ancestor_id") == F.col("sales_channel_id")
    return (
        ancestors(sales_channels, "sales_channel_id", "parent_id")
        .join(direct_totals, "sales_channel_id", "left")
        .groupBy(F.col("ancestor_id").alias("code_id"))
        .agg(
            total("members", is_direct).alias("direct_members"),
            total("members").alias("member_count"),
            total("deals").alias("deal_count"),
            total("premium").alias("total_premium"),
        )
    )

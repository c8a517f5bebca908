"""Change feed for the review centre: contract report changes caused by each daily counsel batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger.config import COMPLETED_MAPPINGS, CURRENT, Mappings, Policy
from leadledger.functions.basics import case_when, is_true
from leadledger.functions.times import time_bucket
from leadledger.operators.eligibility import contract_vehicles, evaluate_eligibility
from leadledger.operators.frames import join_many_to_one, latest_per_key
from leadledger.operators.lifecycle import contracts
from leadledger.plans.warehouse.counsel_changes import (
    PRECEDENCE,
    as_versions,
    conform_extract,
)
from leadledger.sources.files import materialize
from leadledger.sources.store import open_output_table
from leadledger.sources.tables import Source, Tables, open_tables

LAST_BATCH_KEY = "last_batch"

# The contract columns required to select and evaluate its vehicles.
ELIGIBILITY_INPUT_COLUMNS = (
    "counsel_id",
    "customer_id",
    "user_id",
    "counsel_manager_id",
    "vehicle_usage_code",
    "join_insurer_code",
    "deal_at",
)


def eligibility_change_feed(
    spark: SparkSession,
    source: Source,
    *,
    mappings: Mappings = COMPLETED_MAPPINGS,
    policy: Policy = CURRENT,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each new batch's added vehicles, removed vehicles and eligibility changes to the feed.

    Processes the extract's batches after the high-water mark and returns the whole feed. The
    changes and the mark are committed atomically, so an interrupted run neither loses nor
    duplicates rows. The source's counsels must be a snapshot from before the extract's first batch.
    """
    tables = open_tables(spark, source)
    feed = open_output_table(spark, out_dir, "eligibility_changes")
    high_water_mark = feed.notes().get(LAST_BATCH_KEY, "")
    latest_batch = str(
        tables["counsel_extract"].agg(F.max("batch_date")).first()[0] or ""
    )
    if latest_batch > high_water_mark or not feed.exists():
        states = _build_before_after_states(
            _build_contract_versions(tables, policy), high_water_mark, policy.look_back
        )
        vehicles = contract_vehicles(
            states, tables, policy=policy, apart=["batch_date", "side"]
        )
        feed.append(
            _diff_verdicts(evaluate_eligibility(vehicles, mappings)),
            notes={LAST_BATCH_KEY: latest_batch},
        )
    return feed.read()


def _build_contract_versions(tables: Tables, policy: Policy) -> DataFrame:
    """Build the counsel versions that were contracts, each valid for batches ``[since, until)``.

    A null bound is open-ended. A version that arrives after a newer one is discarded. Versions
    overlap only if their counsel is duplicated in the source, which is flagged as ``repeated``.
    """
    incoming = conform_extract(tables["counsel_extract"]).valid()
    sort_keys = [*map(F.expr, PRECEDENCE)]
    latest_per_batch = latest_per_key(incoming, ["counsel_id", "batch_date"], sort_keys)
    versions = as_versions(tables["counsel_application"]).unionByName(
        latest_per_batch.withColumnRenamed("batch_date", "since"),
        allowMissingColumns=True,
    )
    history_window = Window.partitionBy("counsel_id").orderBy("since")
    effective_versions = (
        versions.withColumn("precedence", F.struct(*sort_keys))
        .withColumn(
            "wins", F.col("precedence") == F.max("precedence").over(history_window)
        )
        .filter("wins")
        .withColumn("until", F.lead("since").over(history_window))
        .withColumn("repeated", F.count_if(F.isnull("since")).over(history_window) > 1)
    )
    contract_versions = contracts(
        effective_versions, tables["counsel_status_log"], policy
    )
    label_lookup_columns = ["created_at"] if policy.code_table_labels else []
    projected = contract_versions.select(
        *ELIGIBILITY_INPUT_COLUMNS, *label_lookup_columns, "since", "until", "repeated"
    )
    return materialize(projected, "contract-versions")


def _build_before_after_states(
    versions: DataFrame, after: str, look_back: timedelta
) -> DataFrame:
    """Return the contracts needed to diff each batch, before (``old``) and after (``new``) it.

    A contract affects other verdicts only by keeping its member active for one look-back period.
    Time is therefore bucketed by that length, and a batch uses only the buckets around its changes.

    Within a bucket, an unchanged contract is also pruned if it falls between two that no batch
    changes: the earlier one already makes its member active, and the later one covers the rest of
    its activity window. The states thus preserve whether a member was active, but not the prior
    contract count.
    """
    member_id = F.col("user_id")
    batch_date = F.col("batch_date")
    deal_at = F.col("deal_at")
    valid_from = F.col("since")
    valid_to = F.col("until")
    activity_key = F.struct(
        member_id, F.when(member_id.isNull(), F.col("counsel_id")).alias("counsel_id")
    )
    versions = versions.withColumns(
        {"reach": activity_key, "slot": time_bucket(deal_at, look_back)}
    )
    bucket_keys = ["reach", "slot"]

    unchanged_deal_at = F.when(
        valid_to.isNull() & ~is_true(valid_from.cast("string") > after), deal_at
    )
    unchanged_ranges = versions.groupBy(*bucket_keys).agg(
        F.min(unchanged_deal_at).alias("first_steady"),
        F.max(unchanged_deal_at).alias("last_steady"),
    )
    range_start = F.col("first_steady")
    range_end = F.col("last_steady")
    affected_buckets = _find_affected_buckets(versions, after).join(
        unchanged_ranges.filter(range_start < range_end), bucket_keys, "left"
    )

    in_old_state = ~is_true(valid_from >= batch_date) & ~is_true(valid_to < batch_date)
    in_new_state = ~is_true(valid_from > batch_date) & ~is_true(valid_to <= batch_date)
    is_required = (
        (in_old_state != in_new_state)
        | F.col("repeated")
        | ~is_true((range_start < deal_at) & (deal_at < range_end))
    )
    # Force a sort-merge join: the versions compress so well that Spark would broadcast them.
    states = join_many_to_one(
        versions.hint("merge"), affected_buckets, bucket_keys
    ).filter(is_required)
    sides = F.array(F.when(in_old_state, "old"), F.when(in_new_state, "new"))
    return states.withColumn("side", F.explode(F.array_compact(sides)))


def _find_affected_buckets(versions: DataFrame, after: str) -> DataFrame:
    """Return the time buckets in which each new batch changes a contract, plus adjacent buckets.

    A change can affect verdicts in its own bucket and the next. Evaluating those also requires
    the previous bucket.
    """
    change_dates = F.explode(F.array("since", "until")).alias("batch_date")
    is_new = F.col("batch_date").cast("string") > after
    changed_buckets = (
        versions.select("reach", "slot", change_dates).filter(is_new).distinct()
    )
    # Duplicates of a counsel share vehicles, so evaluate them together regardless of bucket.
    buckets_with_duplicates = (
        versions.filter("repeated").select("reach", "slot").distinct()
    )
    changed_buckets = changed_buckets.unionByName(
        buckets_with_duplicates.join(changed_buckets.drop("slot"), "reach")
    )
    bucket = F.col("slot")
    return changed_buckets.withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket, bucket + 1))
    ).distinct()


def _diff_verdicts(evaluated: DataFrame) -> DataFrame:
    def pivot_column(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column))).alias(
            f"{side}_{column}"
        )

    keys = ["batch_date", "counsel_vehicle_id", "counsel_id"]
    pivoted = evaluated.groupBy(*keys).agg(
        *(
            pivot_column(side, column)
            for column in ("verdict", "reasons")
            for side in ("old", "new")
        )
    )
    change_kind = case_when(
        [
            (F.isnull("old_verdict"), "entered"),
            (F.isnull("new_verdict"), "left"),
            (F.col("old_verdict") != F.col("new_verdict"), "verdict"),
            (F.col("old_reasons") != F.col("new_reasons"), "reasons"),
        ]
    )
    changes = pivoted.select(
        *keys, change_kind.alias("change_kind"), *pivoted.columns[len(keys) :]
    )
    return changes.dropna(subset="change_kind")

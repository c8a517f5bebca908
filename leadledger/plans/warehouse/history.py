"""Version history (SCD Type 2) of each counsel, retained for auditing earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.operators.frames import join_many_to_one, latest_per_key
from leadledger.operators.versions import with_validity
from leadledger.plans.warehouse.counsel_changes import (
    CHANGE_TIME,
    as_versions,
    conform_extract,
)
from leadledger.sources.store import open_output_table
from leadledger.sources.tables import Source, open_tables

VERSION_KEY = ("counsel_id", "valid_from")


def _build_version_history(versions_df: DataFrame) -> DataFrame:
    """Keep the last-arriving version per counsel and change time, and add validity intervals."""
    dated_df = versions_df.withColumn("valid_from", F.expr(CHANGE_TIME))
    return with_validity(
        latest_per_key(dated_df, VERSION_KEY, ["extract_id"]), "counsel_id"
    )


def counsel_version_history(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Merge valid extract rows into ``counsel_history`` and return its validity intervals.

    The first run seeds the history from the stored counsels. Later runs rewrite only the counsels
    in the extract, so late-arriving versions are inserted in order and duplicates have no effect.
    """
    tables = open_tables(spark, source)
    history = open_output_table(spark, out_dir, "counsel_history")
    incoming_df = as_versions(conform_extract(tables["counsel_extract"]).valid())
    if history.exists():
        changed_keys_df = incoming_df.select("counsel_id").distinct()
        existing_df = join_many_to_one(
            history.read(), changed_keys_df, "counsel_id", "left_semi"
        )
        history.upsert(
            _build_version_history(as_versions(existing_df).unionByName(incoming_df)),
            VERSION_KEY,
        )
    else:
        history.replace(
            _build_version_history(
                as_versions(tables["counsel_application"]).unionByName(incoming_df)
            )
        )
    return history.read().select(
        "counsel_id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "counsel_status",
        "user_id",
        "counsel_manager_id",
        "is_deleted",
    )

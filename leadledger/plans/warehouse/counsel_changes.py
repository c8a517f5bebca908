"""Validate daily counsel change extracts and upsert them into the counsel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.operators.conform import ConformedRows, conform
from leadledger.sources.appending import build_high_water_mark_metadata
from leadledger.sources.catalog import BIGINT, COUNSELS
from leadledger.sources.files import materialize, resolve_output_dir
from leadledger.sources.publishing import publish_table
from leadledger.sources.store import CommitMetadata, StoredTable
from leadledger.sources.tables import Source, open_tables

# Versions are ordered by change time, with ties broken by arrival order. The latest is kept.
CHANGE_TIME = "coalesce(updated_at, created_at)"
PRECEDENCE = (CHANGE_TIME, "extract_id")

# Columns that must be non-null for a counsel to be loaded.
REQUIRED_COLUMNS = ("counsel_id", "customer_id", "created_at")


def conform_extract(extract_df: DataFrame) -> ConformedRows:
    """Cast raw extract rows to the counsel schema and validate them."""
    return conform(extract_df, COUNSELS, never_null=REQUIRED_COLUMNS)


def as_versions(counsels_df: DataFrame) -> DataFrame:
    """Select the counsel columns and ``extract_id``, which is null for initial-load rows."""
    if "extract_id" not in counsels_df.columns:
        counsels_df = counsels_df.withColumn("extract_id", F.lit(None).cast(BIGINT))
    return counsels_df.selectExpr(*COUNSELS.columns, "extract_id")


class CounselStore:
    """The warehouse counsel table and its quarantine table for invalid rows.

    Only the highest-precedence version of each counsel is kept, so merges are idempotent and
    independent of how changes are batched or ordered.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = StoredTable(spark, f"{base_dir}/{COUNSELS.name}")
        self.quarantine = StoredTable(spark, f"{base_dir}/counsel_quarantine")

    def start_from(self, counsels_df: DataFrame) -> CounselStore:
        """Initialize the table from ``counsels_df`` if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(as_versions(counsels_df))
        return self

    def read(self) -> DataFrame:
        """Return the current version of each counsel."""
        return as_versions(self.table.read())

    def set_aside(self, invalid_df: DataFrame) -> None:
        """Upsert invalid raw extract rows into the quarantine table by ``extract_id``."""
        self.quarantine.upsert(invalid_df, ["extract_id"])

    def merge(
        self, valid_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Upsert typed extract rows, committing them atomically with the metadata."""
        self.table.upsert(as_versions(valid_df), ["counsel_id"], PRECEDENCE, metadata)

    def catch_up(self, extract_df: DataFrame, one_by_one: bool = True) -> CounselStore:
        """Apply the daily extract batches that are new or have gained rows, oldest first.

        With ``one_by_one``, each batch is committed before the next starts, so an interrupted run
        resumes at the first uncommitted batch. Otherwise all batches are merged in one commit.
        """
        batch_date = F.col("batch_date")
        applied = dict(self.table.notes().get("batches", {}))
        stats_expr = F.array(F.count("*"), F.max("extract_id"))
        stats = dict(extract_df.groupBy(batch_date).agg(stats_expr).collect())
        pending = sorted(
            batch for batch in stats if applied.get(str(batch)) != stats[batch]
        )
        if pending:
            changes = conform_extract(extract_df.filter(batch_date.isin(pending)))
            self.set_aside(changes.invalid())
            staged_df = materialize(
                changes.valid(), "counsel-changes", partition_by="batch_date"
            )
            max_times = dict(
                staged_df.groupBy(batch_date).agg(F.max(F.expr(CHANGE_TIME))).collect()
            )
            for batches in [[batch] for batch in pending] if one_by_one else [pending]:
                applied |= {str(batch): stats[batch] for batch in batches}
                hwm_metadata = build_high_water_mark_metadata(
                    self.table, *map(max_times.get, batches)
                )
                progress = {
                    "batches": applied,
                    "last_batch": str(batches[-1]),
                    **hwm_metadata,
                }
                self.merge(staged_df.filter(batch_date.isin(batches)), progress)
        return self


def conform_counsel_extract(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Cast the raw counsel extract and return each row with its validation result.

    Valid rows are written, typed, to ``counsel_staging``. Invalid rows are written unchanged to
    ``counsel_quarantine``, along with the names of the columns that failed validation.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    changes = conform_extract(open_tables(spark, source)["counsel_extract"])
    publish_table(changes.valid(), output_dir, "counsel_staging")
    CounselStore(spark, output_dir).set_aside(changes.invalid())
    return changes.typed.select(
        "extract_id",
        "counsel_id",
        "customer_id",
        "insurance_end_dt",
        "join_completed_at",
        "updated_at",
        "created_at",
        "is_renewal",
        "is_deleted",
        "is_self_family_contract",
        F.col("bad_columns").isNull().alias("is_valid"),
        "bad_columns",
    )


def incremental_upsert(
    spark: SparkSession,
    source: Source,
    *,
    compact: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the extract's daily batches into the stored counsel table and return the table.

    Late-arriving rows are applied but never overwrite a newer version. Soft-deleted counsels are
    retained. Only changes are written, unless ``compact`` is set, which rewrites the table.
    """
    tables = open_tables(spark, source)
    store = CounselStore(spark, resolve_output_dir(spark, out_dir))
    store.start_from(tables["counsel_application"]).catch_up(tables["counsel_extract"])
    if compact:
        store.table.compact()
    return store.read()

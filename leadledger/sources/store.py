"""Versioned Parquet tables with atomic commits, written by batch loads and streams.

Every write goes to a new ``part=...`` directory and becomes visible when a numbered manifest in
``_versions`` lists it. The manifest also holds the job's commit metadata (``notes``), such as its
high-water mark, so data and progress are committed together. Nothing is overwritten or deleted: a
failed write leaves an unreferenced directory, and readers of an earlier version can finish. Each
table supports one writer at a time. User-facing exports go through ``publishing`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from posixpath import basename
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadledger.operators.frames import latest_per_key, create_empty_df
from leadledger.sources import files

CommitMetadata = Mapping[str, Any]


class Version(NamedTuple):
    """The contents of one manifest in ``_versions``. Version 0 means nothing has been committed.

    Attributes:
        parts: Maps each part directory to its compaction level: 0 for a full snapshot, 1 for a
            single append or upsert, plus one for each time those deltas were compacted.
        merge_keys: The upsert keys, set while the stored parts may hold multiple rows per key.
    """

    number: int = 0
    parts: Mapping[str, int] = {}
    schema: Mapping[str, Any] | None = None
    partition_by: str | None = None
    merge_keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    notes: CommitMetadata = {}


class VersionedDirectory:
    """A directory whose contents are updated through atomic, versioned commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._seen = Version()

    def version(self) -> Version:
        """Return the current version, listing manifests only if the cache is empty or stale."""
        if not self._seen.number or files.exists(
            self.spark, self._file(self._seen.number + 1)
        ):
            manifest = files.find_last_path(self.spark, f"{self.path}/_versions/*.json")
            self._seen = (
                Version(**files.read_json(self.spark, manifest))
                if manifest
                else Version()
            )
        return self._seen

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def notes(self) -> CommitMetadata:
        """Return the commit metadata, which holds the latest value written for each key."""
        return self.version().notes

    def publish(self, write: Callable[[str], object]) -> None:
        """Call ``write`` on a new part directory and commit it as a full snapshot."""
        self._add_part(Version(self.version().number), write, level=0)

    def current_part(self) -> str:
        """Return the path of the most recently committed part."""
        return f"{self.path}/{max(self._published().parts)}"

    def unused_parts(self) -> list[str]:
        """List the parts left by old versions and failed writes, for a retention job to delete."""
        version = self.version()
        next_prefix = f"part={version.number + 1:010d}"
        all_parts = map(basename, files.glob_paths(self.spark, f"{self.path}/part=*"))
        unused = (
            part
            for part in all_parts
            if part < next_prefix and part not in version.parts
        )
        return [f"{self.path}/{part}" for part in unused]

    def _file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _published(self) -> Version:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version

    def _add_part(
        self, base: Version, write: Callable[[str], object], level: int
    ) -> Version:
        number = base.number + 1
        part = f"part={number:010d}-{uuid4().hex[:8]}"
        write(f"{self.path}/{part}")
        version = base._replace(number=number, parts={**base.parts, part: level})
        files.create_json(self.spark, self._file(number), version._asdict())
        self._seen = Version(**files.read_json(self.spark, self._file(number)))
        return self._seen


class StoredTable(VersionedDirectory):
    """A versioned Parquet table that supports replace, append and upsert.

    An append or upsert writes only its own rows, so its cost does not grow with the table;
    upserts are merged on read. Once ``fold_after`` parts accumulate at one level, they are
    compacted into a single part, which limits the small files a long-running stream leaves to read.
    """

    def __init__(self, spark: SparkSession, path: str, fold_after: int = 16) -> None:
        super().__init__(spark, path)
        self.fold_after = fold_after

    def read(self, partitions: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current rows, optionally pruning by a predicate on partition values."""
        version = self._published()
        return self._read(version, list(version.parts), partitions)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        version = self._published()
        return self._read(version, [max(version.parts)])

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> StoredTable:
        """Replace the table's rows and commit metadata with ``df`` and ``notes``."""
        empty_version = Version(
            self.version().number, partition_by=partition_by, notes=notes or {}
        )
        self._add_rows(empty_version, df, level=0)
        return self

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> StoredTable:
        """Append ``df`` to the table. ``partition_by`` must match the existing partitioning."""
        version = self.version()
        if version.parts and version.partition_by != partition_by:
            raise ValueError(f"{self.path} is partitioned by {version.partition_by}")
        return self._increment(version._replace(partition_by=partition_by), df, notes)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> StoredTable:
        """Insert rows with new keys and update rows with existing keys.

        For each key, the row ranked highest by the SQL expressions in ``precedence`` is kept.
        Nulls rank lowest, and ties go to the latest write.
        """
        version = self.version()._replace(merge_keys=keys, precedence=precedence)
        return self._increment(version, df, notes)

    def compact(self) -> StoredTable:
        """Rewrite an upserted table with one row per key, so reads need no merge until it changes."""
        version = self.version()
        if version.merge_keys:
            self.replace(self.read(), version.partition_by, version.notes)
        return self

    def _increment(
        self, version: Version, df: DataFrame, notes: CommitMetadata | None
    ) -> StoredTable:
        version = self._fold_small_parts(version)
        self._add_rows(
            version._replace(notes={**version.notes, **(notes or {})}), df, 1
        )
        return self

    def _fold_small_parts(self, version: Version) -> Version:
        level = 1
        while (
            len(to_compact := [p for p, lvl in version.parts.items() if lvl == level])
            >= self.fold_after
        ):
            base = version._replace(
                parts={p: lvl for p, lvl in version.parts.items() if lvl != level}
            )
            level += 1
            version = self._add_rows(base, self._read(version, to_compact), level)
        return version

    def _add_rows(self, base: Version, df: DataFrame, level: int) -> Version:
        writer = df.write
        if base.partition_by:
            # Unlike repartition, the rebalance hint splits skewed partitions.
            writer = df.hint("rebalance", base.partition_by).write.partitionBy(
                base.partition_by
            )
        base_with_schema = base._replace(schema=df.schema.jsonValue())
        return self._add_part(base_with_schema, writer.parquet, level)

    def _read(
        self,
        version: Version,
        parts: Sequence[str],
        partitions: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        base_parts = [part for part in parts if version.parts[part] == 0]
        delta_parts = [part for part in parts if part not in base_parts]
        if not (version.merge_keys and delta_parts):
            return self._scan(version, parts, partitions).drop("part")

        # Rank only rows with an upserted key, so predicate pushdown still applies to the rest.
        keys = list(version.merge_keys)
        order_by = [*map(F.expr, version.precedence), "part"]
        base_df, delta_df = (
            self._scan(version, group, partitions)
            for group in (base_parts, delta_parts)
        )
        candidates_df = base_df.join(
            delta_df.select(keys), keys, "left_semi"
        ).unionByName(delta_df)
        unchanged_df = base_df.join(delta_df.select(keys), keys, "left_anti")
        merged_df = unchanged_df.unionByName(
            latest_per_key(candidates_df, keys, order_by)
        )
        return merged_df.select(*base_df.columns).drop("part")

    def _scan(
        self,
        version: Version,
        parts: Sequence[str],
        partitions: Callable[[str], bool] | None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema).add("part", "string")
        paths = [f"{self.path}/{part}" for part in parts]
        if partitions:
            partition_paths = [
                path
                for part in paths
                for path in files.glob_paths(self.spark, f"{part}/*=*")
            ]
            paths = [
                path for path in partition_paths if partitions(path.rsplit("=", 1)[1])
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names) if version.partition_by else df


def open_output_table(
    spark: SparkSession, out_dir: str | None, name: str
) -> StoredTable:
    """Open the named table under ``out_dir``, or in a new working directory if none is given."""
    return StoredTable(spark, f"{files.resolve_output_dir(spark, out_dir)}/{name}")

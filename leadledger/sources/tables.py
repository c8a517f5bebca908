"""The set of input tables that a job reads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.sources import files
from leadledger.sources.catalog import SPECS, TableSpec
from leadledger.sources.store import StoredTable


class Tables:
    """Input tables, opened lazily and looked up by name, as in ``tables["users"]``."""

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(SPECS[name])
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            lambda spec: (
                overrides[spec.name] if spec.name in overrides else self[spec.name]
            )
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ) -> Tables:
        """Open tables in a directory, from ``<name>.parquet`` or a load's ``<name>`` output.

        Args:
            names: Table name overrides, such as ``{"policyholder": "customer"}``.
        """

        def open_table(spec: TableSpec) -> DataFrame:
            path = (
                f"{str(folder).rstrip('/')}/{(names or {}).get(spec.name, spec.name)}"
            )
            if files.exists(spark, f"{path}.parquet"):
                return spark.read.schema(spec.schema).parquet(f"{path}.parquet")
            table = StoredTable(spark, path)
            df = (
                table.read()
                if table.exists()
                else spark.read.schema(spec.schema).parquet(path)
            )
            return df.select(*spec.columns)

        return cls(open_table)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str | None = None,
        names: Mapping[str, str] | None = None,
    ) -> Tables:
        """Open tables or views from a Spark catalog, casting columns to the declared types.

        Args:
            namespace: ``database`` or ``catalog.database``; defaults to the current namespace.
            names: Table name overrides, such as ``{"policyholder": "customer"}``.
        """

        def open_table(spec: TableSpec) -> DataFrame:
            name = (names or {}).get(spec.name, spec.name)
            df = spark.table(f"{namespace}.{name}" if namespace else name)
            return df.select(
                *(F.col(f.name).cast(f.type).alias(f.name) for f in spec.fields)
            )

        return cls(open_table)


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument, either a directory path or a ``Tables`` instance."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)

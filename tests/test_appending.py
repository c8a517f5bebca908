"""Source scan counts and high-water marks for incremental appends. All rows are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadledger.plans.warehouse.increments import incremental_append
from leadledger.sources.appending import MONTH_COLUMN, high_water_mark, with_month
from leadledger.sources.catalog import STATUS_LOG
from leadledger.sources.store import StoredTable
from leadledger.sources.tables import Tables
from tests.building import at, write_rows
from tests.comparing import collect_sorted


@pytest.fixture
def log(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed status log from (id, timestamp) pairs."""

    def create_log(*rows):
        path = tmp_path_factory.mktemp("log") / "log.parquet"
        records = [
            {"log_id": log_id, "created_at": ts and at(ts)} for log_id, ts in rows
        ]
        write_rows(path, STATUS_LOG.name, records)
        return spark.read.schema(STATUS_LOG.schema).parquet(str(path))

    return create_log


@pytest.fixture
def table(spark, out):
    return StoredTable(spark, f"{out}/{STATUS_LOG.name}")


@pytest.fixture
def load(spark, out, table):
    """Provide an incremental loader that returns the stored IDs and the new high-water mark."""

    def run_append(df):
        source = Tables(lambda _: df)
        incremental_append(spark, source, specs=[STATUS_LOG], late_days=0, out_dir=out)
        return [
            key for (key,) in collect_sorted(table.read(), "log_id")
        ], high_water_mark(table)

    return run_append


def test_append_scans_source_at_most_twice(spark, log, load):
    rows_read = spark.sparkContext.accumulator(0)

    def with_read_counter(df):
        count_udf = F.udf(
            lambda _: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.filter(count_udf("log_id"))

    # The last timestamp falls in a DST gap in the session time zone.
    rows = [
        (1, "01-31"),
        (2, "02-29 23:00"),
        (3, "02-29 23:00"),
        (4, "03-10 02:30:00.000001"),
    ]
    assert load(with_read_counter(log(*rows[:2]))) == ([1, 2], at("02-29 23:00"))
    assert rows_read.value <= 2 * 2
    assert load(with_read_counter(log(*rows))) == (
        [1, 2, 3, 4],
        at("03-10 02:30:00.000001"),
    )
    assert rows_read.value <= 2 * (2 + 4)


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_append_handles_empty_input_nulls_and_duplicates(
    log, load, configure, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    assert load(log()) == ([], None)
    rows = [(1, None), (2, "01-05"), (2, "01-05"), (None, "01-02"), (None, "01-02")]
    assert load(log(*rows)) == ([1, 2, None], at("01-05"))
    assert load(log(*rows)) == ([1, 2, None], at("01-05"))
    assert load(log()) == ([1, 2, None], at("01-05"))
    # An existing ID is a duplicate even with a later timestamp; a null ID matches no stored row.
    assert load(log(*rows, (2, "01-07"))) == ([1, 2, None], at("01-07"))
    assert load(log(*rows, (None, "02-01"))) == ([1, 2, None, None], at("02-01"))


def test_initial_load_keeps_rows_with_null_id_or_timestamp(log, load):
    rows = [(1, None), (2, "01-05"), (2, "01-05"), (None, "01-06"), (None, "01-09")]
    assert load(log(*rows)) == ([1, 2, None], at("01-09"))


def test_rows_stored_past_high_water_mark_advance_it_without_duplicates(
    log, load, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load(log((1, "01-05")))
    table.append(with_month(log((2, "04-30"))), MONTH_COLUMN)
    assert load(log((1, "01-05"), (2, "04-30"))) == ([1, 2], at("04-30"))


def test_append_keeps_spark_session_serializable(spark, log, load):
    """A fitted classifier references its SparkSession, which gets serialized to the executors."""
    load(log((1, "01-05")))
    assert spark._jvm.org.apache.commons.lang3.SerializationUtils.serialize(
        spark._jsparkSession
    )

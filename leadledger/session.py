"""Build a SparkSession with the recommended configuration for these jobs.

The settings do not affect results, so the jobs can also run in an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep per-counsel state, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One report or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column dominates the time to build a wide report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "leadledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which only ``settings`` can override."""
    conf = SparkConf().setAll(
        [*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()]
    )
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()

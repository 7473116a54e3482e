"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hub airports cause skewed join partitions, and splitting them is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs block on observed metrics delivered as listener events, so the queue must not overflow during task bursts.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Reuse generated code across loop iterations and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The default batch size of 4,096 rows would use gigabytes of memory when response bodies reach 1 MB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit; `settings` override the defaults."""
    builder = SparkSession.builder.appName("kerbflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

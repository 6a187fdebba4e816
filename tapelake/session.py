"""SparkSession creation and configuration helpers."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches reuse the same few hundred generated classes; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid the sidecar checksum file that Hadoop writes and opens for every local file. Parquet has its own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also work with any other session, in any time zone."""
    builder = SparkSession.builder.appName("tapelake").config(
        map=_DEFAULTS | (options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_tuning_defaults(spark)
    return spark


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply the library's performance tuning defaults without overriding values set by the user.

    These options don't affect results. ``build_session`` calls this; call it directly if you create your own session.
    """
    options = {
        # Push per-group limits below the shuffle even when they exceed 1000 rows, as hot table limits do.
        "spark.sql.optimizer.windowGroupLimitThreshold": 1_000_000,
        # Split join partitions skewed by high-volume symbols, even if this adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Run small directory listings on the driver, and large ones with one task per core instead of per directory.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 128,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 8
        ),
        # Limit coalescing: a small compressed partition can still be expensive, e.g. when it writes hundreds of files.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config options without overriding values that are already set."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE from coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

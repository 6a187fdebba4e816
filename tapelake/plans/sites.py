"""Build scratch sites in the shared folder from write logs, for plans that operate on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tapelake.jobs.hot import write_hot
from tapelake.jobs.loads import load_write_log, to_storage_format
from tapelake.sources.site import Site

DASHBOARD_ROWS = 1024


def build_site_with_history(
    spark: SparkSession,
    logs: dict[str, DataFrame],
    *,
    daily: bool = True,
    compression: str = "snappy"
) -> Site:
    """Build a site that stores the latest row per key from ``logs``, a mapping of data type to write log."""
    site = Site.scratch(spark, daily=daily, compression=compression)
    for data_type, log_df in logs.items():
        load_write_log(site, data_type, log_df)
    return site


def build_site_with_hot_tables(
    spark: SparkSession, logs: dict[str, DataFrame], size: int = DASHBOARD_ROWS
) -> Site:
    """Build a site with hot tables populated from the write logs, and no history."""
    site = Site.scratch(spark, daily=False)
    for data_type, log_df in logs.items():
        write_hot(site.hot(data_type), to_storage_format(log_df, data_type), size)
    return site

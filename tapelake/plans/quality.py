"""Data quality checks for stored tables and source feeds."""

from pyspark.sql import DataFrame, SparkSession

from tapelake.folders import stage
from tapelake.jobs.quarantine import validate_and_route_books, validate_and_route_trades
from tapelake.operators import audits, gaps
from tapelake.operators.cursors import high_water_marks
from tapelake.operators.resume import find_resume_points
from tapelake.operators.validation import filter_valid_trades
from tapelake.operators.versions import (
    standing,
    select_deduplicated_trades,
    union_labelled,
)
from tapelake.schemas import KEYS, TRADES
from tapelake.sources.dataset import Dataset
from tapelake.sources.depth import decode_snapshots, validate_snapshots
from tapelake.sources.pages import decode_pages
from tapelake.sources.site import Site


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trade write log, quarantine invalid rows, and return them with their rule violations."""
    quarantined_df = validate_and_route_trades(
        Site.scratch(spark), Dataset(spark, data_dir).table("trades")
    )
    return quarantined_df.select("write_seq", "symbol", "agg_trade_id", "violations")


def validate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order book write log, quarantine invalid rows, and return them with their rule violations."""
    dataset = Dataset(spark, data_dir)
    quarantined_df = validate_and_route_books(
        Site.scratch(spark), dataset.table("order_books"), dataset.table("tick_config")
    )
    return quarantined_df.select("write_seq", "symbol", "ts", "tick_size", "violations")


def validate_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw snapshot's validation result, showing which are excluded from order books and why."""
    return validate_snapshots(
        decode_snapshots(Dataset(spark, data_dir).snapshots())
    ).distinct()


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate-key rows and keys with conflicting writes, per store and symbol."""
    logs = Dataset(spark, data_dir).logs()
    return union_labelled(
        "data_type",
        {
            data_type: audits.count_duplicates(log_df, KEYS[data_type])
            for data_type, log_df in logs.items()
        },
    )


def trade_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose fill IDs or timestamp are out of sequence with the previous trade."""
    return audits.find_sequence_breaks(Dataset(spark, data_dir).current_trades())


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly trade feed failures and latency per symbol."""
    return audits.feed_health(decode_pages(Dataset(spark, data_dir).pages()))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trades priced above twice or below half their symbol's daily median."""
    dataset = Dataset(spark, data_dir)
    medians_df = stage(audits.daily_medians(dataset.clean_trades()))
    return select_deduplicated_trades(
        dataset.table("trades"),
        lambda df: audits.find_price_outliers(filter_valid_trades(df), medians_df),
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that are missing, extra or stale in the replica after timestamp-based sync."""
    dataset = Dataset(spark, data_dir)
    return audits.find_replica_drift(
        dataset.table("trades"), standing(dataset.table("replica_trades"), TRADES)
    )


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade ID ranges missing from the store, with the timestamps before and after each gap."""
    log_df = Dataset(spark, data_dir).table("trades")
    return gaps.with_boundary_times(stage(gaps.id_gaps(log_df)), log_df)


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's resume point: how far landed pages extend its stored trades without an ID gap."""
    dataset = Dataset(spark, data_dir)
    cursors_df = high_water_marks(dataset.table("trades")).withColumnRenamed(
        "max_trade_id", "start_id"
    )
    return find_resume_points(decode_pages(dataset.pages()), cursors_df)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which at least one order book poll was missed, per symbol."""
    return gaps.snapshot_gaps(Dataset(spark, data_dir).table("order_books"))

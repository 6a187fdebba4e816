"""Incremental loads and backfills, each run against a store initialized from the dataset's write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapelake.folders import stage
from tapelake.functions.time import TimestampLike
from tapelake.jobs import backfill, loads
from tapelake.operators.backfill import (
    resolve_id_ranges,
    trades_in_ranges,
    trades_since,
)
from tapelake.operators.cursors import (
    after_id,
    high_water_marks,
    summarize_book_batch,
    summarize_trade_batch,
)
from tapelake.operators.ticks import explode_ticks
from tapelake.plans.sites import build_site_with_history
from tapelake.schemas import BOOKS, TRADE_COLUMNS, TRADES
from tapelake.sources.dataset import Dataset


def update_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fetched trades after each symbol's cursor, refresh the hot table, and return a per-symbol summary."""
    dataset = Dataset(spark, data_dir)
    return loads.update_trades(
        build_site_with_history(spark, {TRADES: dataset.table("trades")}, daily=False),
        dataset.pages(),
    )


def update_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order books built from raw depth snapshots, refresh the hot table, and return a per-symbol summary."""
    dataset = Dataset(spark, data_dir)
    site = build_site_with_history(
        spark, {BOOKS: dataset.table("order_books")}, daily=False
    )
    return loads.update_books(
        site, dataset.snapshots(), tick_sizes=dataset.table("tick_config")
    )


def upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parseable uploads into the store and return all stored rows with their origin."""
    dataset = Dataset(spark, data_dir)
    return loads.upsert_trades(
        build_site_with_history(spark, {TRADES: dataset.table("trades")}, daily=False),
        dataset.uploads(),
    )


def write_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetched trades into daily partitions and return row counts for each rewritten partition."""
    dataset = Dataset(spark, data_dir)
    return loads.merge_by_day(
        build_site_with_history(spark, {TRADES: dataset.table("trades")}),
        dataset.fetched_trades(),
    )


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requested ranges of fetched trades into the date-partitioned store and return a per-request summary."""
    dataset = Dataset(spark, data_dir)
    site = build_site_with_history(spark, {TRADES: dataset.table("trades")})
    return backfill.backfill_ranges(
        site, dataset.pages(), dataset.table("backfill_requests")
    )


def backfill_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched trades from each open-ended request's start time onward, without storing them."""
    dataset = Dataset(spark, data_dir)
    return trades_since(dataset.fetched_trades(), dataset.table("backfill_requests"))


def repair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store's ID gaps from fetched pages and report how much of each gap was filled."""
    dataset = Dataset(spark, data_dir)
    return backfill.repair_gaps(
        build_site_with_history(spark, {TRADES: dataset.table("trades")}, daily=False),
        dataset.pages(),
    )


def plan_backfill(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-04 00:00:01"
) -> DataFrame:
    """Plan the fewest page requests needed to fill every ID gap that the exchange can still serve."""
    dataset = Dataset(spark, data_dir)
    site = build_site_with_history(
        spark, {TRADES: dataset.table("trades")}, daily=False
    )
    return backfill.plan_backfill(site, dataset.pages(), as_of=as_of)


def after_id_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that the next incremental load would write."""
    dataset = Dataset(spark, data_dir)
    cursors_df = stage(
        high_water_marks(dataset.table("trades")).select(
            "symbol", col("max_trade_id").alias("cursor_id")
        )
    )
    return after_id(dataset.fetched_trades(), cursors_df).select(*TRADE_COLUMNS)


def trade_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the trade load and return the count and time range of new rows for each polled symbol."""
    polled_symbols_df = (
        Dataset(spark, data_dir).table("trade_pages").select("symbol").distinct()
    )
    return summarize_trade_batch(after_id_cursor(spark, data_dir), polled_symbols_df)


def book_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the order book load and return the batch's row count, tick count and start time per symbol."""
    dataset = Dataset(spark, data_dir)
    return summarize_book_batch(
        explode_ticks(dataset.usable_snapshots(), dataset.table("tick_config"))
    )


def trade_id_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each backfill request's start and end times to trade IDs."""
    dataset = Dataset(spark, data_dir)
    return resolve_id_ranges(
        dataset.fetched_trades(), dataset.table("backfill_requests")
    )


def trades_in_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trades that backfilling all requests would write."""
    dataset = Dataset(spark, data_dir)
    fetched_df = stage(dataset.fetched_trades().select(*TRADE_COLUMNS))
    return trades_in_ranges(
        fetched_df,
        stage(resolve_id_ranges(fetched_df, dataset.table("backfill_requests"))),
    )

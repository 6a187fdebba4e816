"""Serve stored data through batched requests, pagination, hot table reads and JSON exports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapelake.folders import scratch_folder
from tapelake.functions.time import TimestampLike
from tapelake.jobs import exchange
from tapelake.operators.candles import candles
from tapelake.operators.ordering import page, with_position
from tapelake.operators.requests import (
    CANDLE_READS,
    answer_book_reads,
    answer_candle_reads,
    answer_trade_reads,
)
from tapelake.operators.slicing import trailing, with_side_and_notional, zero_filled
from tapelake.operators.validation import filter_valid_trades
from tapelake.operators.versions import select_deduplicated_trades
from tapelake.plans.sites import build_site_with_history, build_site_with_hot_tables
from tapelake.reader import Reader, Symbols
from tapelake.schemas import BOOK_LEVELS, BOOKS, TRADE_COLUMNS, TRADE_ORDER, TRADES
from tapelake.sources.dataset import Dataset


def get_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of results for each trade read request."""
    dataset = Dataset(spark, data_dir)
    return answer_trade_reads(dataset.table("trades"), dataset.table("read_requests"))


def get_orderbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of results for each order book read request."""
    dataset = Dataset(spark, data_dir)
    return answer_book_reads(
        dataset.table("order_books"), dataset.table("read_requests")
    )


def get_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles for each OHLCV read request."""
    dataset = Dataset(spark, data_dir)
    return answer_candle_reads(dataset.table("trades"), dataset.table("read_requests"))


def get_hot_trades(
    spark: SparkSession, data_dir: str, start: TimestampLike | None = "2025-02-24"
) -> DataFrame:
    """Write the hot trade table and return its recent rows, with missing values filled with zero."""
    site = build_site_with_hot_tables(
        spark, {TRADES: Dataset(spark, data_dir).table("trades")}
    )
    recent_df = zero_filled(Reader(site, hot=True).trades(start=start))
    return with_position(recent_df, TRADE_ORDER).select("position", *TRADE_COLUMNS)


def get_hot_books(
    spark: SparkSession, data_dir: str, levels: int = 5, cumulative: bool = True
) -> DataFrame:
    """Write the hot order book table and return its top levels, with missing values filled with zero."""
    if not 1 <= levels <= BOOK_LEVELS:
        raise ValueError(f"Levels must be from 1 to {BOOK_LEVELS}, got {levels}")
    site = build_site_with_hot_tables(
        spark, {BOOKS: Dataset(spark, data_dir).table("order_books")}
    )
    return zero_filled(
        Reader(site, hot=True).books(levels=levels, cumulative=cumulative)
    )


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    start: TimestampLike | None = "2025-02-10",
    end: TimestampLike | None = "2025-02-17",
) -> DataFrame:
    """Write the date-partitioned trade store and read a time range from it using partition pruning."""
    site = build_site_with_history(
        spark, {TRADES: Dataset(spark, data_dir).table("trades")}
    )
    return Reader(site).trades(symbols, start=start, end=end)


def last_hour_trades(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-01 12:00"
) -> DataFrame:
    """Return valid trades from the trailing hour, with taker side and notional value."""
    log_df = Dataset(spark, data_dir).table("trades")
    recent_df = select_deduplicated_trades(
        log_df, lambda df: trailing(df, as_of, timedelta(hours=1))
    )
    enriched_df = with_side_and_notional(filter_valid_trades(recent_df))
    return enriched_df.select(
        "symbol", "agg_trade_id", "ts", "price", "quantity", "side", "notional"
    )


def page_head(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 100
) -> DataFrame:
    """Return one page of trades per symbol, offset from the oldest trade."""
    return _get_trade_page(Dataset(spark, data_dir), limit, offset, from_tail=False)


def page_tail(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 100
) -> DataFrame:
    """Return one page of trades per symbol, offset from the latest trade."""
    return _get_trade_page(Dataset(spark, data_dir), limit, offset, from_tail=True)


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's latest trades as a JSON envelope, then read back and return the envelopes."""
    return exchange.export_trades(
        Dataset(spark, data_dir).current_trades(), scratch_folder(spark, "export")
    )


def export_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's latest order book rows as a JSON envelope, then read back and return the envelopes."""
    books_df = Dataset(spark, data_dir).current_books().drop("write_seq")
    return exchange.export_books(books_df, scratch_folder(spark, "export"))


def export_candles(
    spark: SparkSession, data_dir: str, timeframe: str = "1h"
) -> DataFrame:
    """Export each symbol's latest candles as a JSON envelope, then read back and return the envelopes."""
    latest_candles_df = candles(
        Dataset(spark, data_dir).clean_trades(),
        timeframe,
        last=CANDLE_READS.default_limit,
    )
    return exchange.export_candles(
        latest_candles_df, scratch_folder(spark, "export"), timeframe
    )


def _get_trade_page(
    dataset: Dataset, limit: int, offset: int, *, from_tail: bool
) -> DataFrame:
    timestamped_df = dataset.current_trades().dropna(subset="ts")
    return page(
        timestamped_df, ["symbol"], TRADE_ORDER, limit, offset, from_tail=from_tail
    ).select("position", *TRADE_COLUMNS)

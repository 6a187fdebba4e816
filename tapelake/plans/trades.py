"""Trade analytics: prices, volumes and execution costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapelake.operators import flow, takers
from tapelake.operators.execution import daily_execution_costs, with_prevailing_quote
from tapelake.sources.dataset import Dataset

_TRADE_BASE_COLUMNS = ("symbol", "agg_trade_id", "ts")


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative volume-weighted average price (VWAP) per symbol."""
    return flow.daily_vwap(Dataset(spark, data_dir).clean_trades())


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's trailing one-hour VWAP."""
    vwap_df = flow.trailing_vwap(Dataset(spark, data_dir).clean_trades())
    return vwap_df.select(
        *_TRADE_BASE_COLUMNS, "window_trades", col("vwap").alias("vwap_1h")
    )


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid trade for each symbol."""
    return flow.latest_trades(Dataset(spark, data_dir).clean_trades())


def latest_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics per symbol: the latest trade and the volume of the last 100 trades."""
    return flow.recent_activity(Dataset(spark, data_dir).clean_trades())


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly taker buy and sell flow per symbol."""
    return flow.hourly_taker_flow(Dataset(spark, data_dir).clean_trades())


def taker_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct taker orders from their trades, with each order's total size and sweep depth."""
    return takers.build_taker_orders(Dataset(spark, data_dir).clean_trades())


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trades by notional value per symbol and day."""
    return flow.largest_per_day(Dataset(spark, data_dir).clean_trades())


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume by price bucket, using the same tick sizes as the order books."""
    dataset = Dataset(spark, data_dir)
    return flow.volume_by_price(dataset.clean_trades(), dataset.table("tick_config"))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trade notional per symbol and market-wide, for identifying large trades."""
    return flow.sketch_trade_sizes(Dataset(spark, data_dir).clean_trades())


def distinct_trades_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap approximate count of distinct trades in the write log, per symbol and day."""
    return flow.estimate_distinct_trades(Dataset(spark, data_dir).table("trades"))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing best bid, best ask and imbalance."""
    dataset = Dataset(spark, data_dir)
    quote_columns = ("best_bid", "best_ask", "imbalance")
    joined_df = with_prevailing_quote(
        dataset.clean_trades(), dataset.quotes().select("symbol", "ts", *quote_columns)
    )
    quote_time = col("quote.ts").alias("quote_time")
    return joined_df.select(
        *_TRADE_BASE_COLUMNS,
        "price",
        quote_time,
        *(f"quote.{name}" for name in quote_columns),
    )


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker execution costs and post-trade mid-price moves per symbol and day."""
    dataset = Dataset(spark, data_dir)
    return daily_execution_costs(dataset.clean_trades(), dataset.quotes())

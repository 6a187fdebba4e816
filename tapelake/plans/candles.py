"""Plans that build OHLCV candles from valid trades and derive time series from their closing prices."""

from pyspark.sql import DataFrame, SparkSession

from tapelake.folders import stage
from tapelake.functions.time import HOUR, MINUTE
from tapelake.functions.timeframes import STANDARD_TIMEFRAMES
from tapelake.jobs.candles import merge_and_renew_candles, save_candles
from tapelake.operators.candles import candles, closing_prices, multi_timeframe_candles
from tapelake.operators.correlation import find_correlated_groups, pair_correlations
from tapelake.operators.execution import build_market_grid
from tapelake.operators.ordering import with_position
from tapelake.operators.series import daily_volatility, log_returns, with_ema
from tapelake.operators.validation import filter_valid_trades
from tapelake.plans.sites import build_site_with_history
from tapelake.schemas import OHLCV, TRADE_ORDER, TRADES
from tapelake.sources.dataset import Dataset
from tapelake.sources.partitioned import small_splits
from tapelake.sources.site import Site


def ohlcv(spark: SparkSession, data_dir: str, timeframe: str = "1h") -> DataFrame:
    """Build candles for each symbol, omitting periods with no trades."""
    return candles(Dataset(spark, data_dir).clean_trades(), timeframe, dense=False)


def materialize_candles(
    spark: SparkSession, data_dir: str, timeframe: str = "1h"
) -> DataFrame:
    """Save each symbol's full candle history, including empty periods, and read it back."""
    return save_candles(
        Site.scratch(spark), Dataset(spark, data_dir).clean_trades(), timeframe
    )


def last_24_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 24 hourly candles for each symbol, including empty hours."""
    hourly_candles = candles(Dataset(spark, data_dir).clean_trades(), "1h", last=24)
    return with_position(hourly_candles, ["ts"]).select(
        "symbol", "position", "ts", *OHLCV
    )


def ohlcv_multi_timeframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles for timeframes from one minute to one day in a single pass over the trades."""
    return multi_timeframe_candles(
        Dataset(spark, data_dir).clean_trades(), STANDARD_TIMEFRAMES, dense=False
    )


def ohlcv_ungrouped(
    spark: SparkSession, data_dir: str, timeframe: str = "5min"
) -> DataFrame:
    """Build a single candle series over all trades, as if the input had no symbol column."""
    return candles(
        Dataset(spark, data_dir).clean_trades().drop("symbol"),
        timeframe,
        order=[*TRADE_ORDER, "write_seq"],
    )


def ohlcv_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seven-minute and two-day candles, anchored at midnight of each symbol's first day."""
    return multi_timeframe_candles(
        Dataset(spark, data_dir).clean_trades(), ["7min", "2D"]
    )


def ohlcv_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly candles, and monthly candles labelled by month start and by month end."""
    return multi_timeframe_candles(
        Dataset(spark, data_dir).clean_trades(), ["W", "MS", "ME"]
    )


def refresh_candles(
    spark: SparkSession, data_dir: str, timeframe: str = "1h"
) -> DataFrame:
    """Save candles for the stored trades, merge in the fetched trades, and return the recomputed candles."""
    dataset = Dataset(spark, data_dir)
    site = build_site_with_history(
        spark, {TRADES: dataset.table("trades")}, daily=False
    )
    save_candles(site, filter_valid_trades(site.store(TRADES).read()), timeframe)
    with small_splits(spark):
        fetched_trades = stage(dataset.fetched_trades(), in_order=True)
    return merge_and_renew_candles(site, fetched_trades, timeframe)


def candles_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align close and volume with mid price, spread and imbalance on a five-minute grid."""
    dataset = Dataset(spark, data_dir)
    return build_market_grid(dataset.clean_trades(), dataset.quotes())


def candle_ema(
    spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (12, 26)
) -> DataFrame:
    """Return one-minute closes with their fast and slow exponential moving averages."""
    return with_ema(
        closing_prices(Dataset(spark, data_dir).clean_trades(), MINUTE), MINUTE, spans
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute closes."""
    return daily_volatility(
        closing_prices(Dataset(spark, data_dir).clean_trades(), 5 * MINUTE)
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the symbols' four-hour returns."""
    return pair_correlations(_stage_log_returns(Dataset(spark, data_dir)))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols with correlated four-hour returns."""
    return find_correlated_groups(_stage_log_returns(Dataset(spark, data_dir)))


def _stage_log_returns(dataset: Dataset, width: int = 4 * HOUR) -> DataFrame:
    return stage(log_returns(closing_prices(dataset.clean_trades(), width), width))

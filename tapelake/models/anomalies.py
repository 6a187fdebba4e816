"""Minute-level anomaly detection against each symbol's own baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tapelake.folders import Folder
from tapelake.functions.market import BASIS_POINTS, spread_bps
from tapelake.functions.numbers import is_finite
from tapelake.functions.time import MINUTE, floor_time, micros, utc_date
from tapelake.operators.candles import candles
from tapelake.operators.ordering import with_distributed_position

# Minimum distance from the median, in robust standard deviations, for a minute to be reported.
THRESHOLD = 4.0

_MINUTE_KEY = ["symbol", "ts"]
# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_NORMAL_RANGE = 3.29


def minute_measures(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one ``value`` per symbol, minute and ``measure``, transformed to be roughly normally distributed.

    ``volume``, ``spread`` and ``depth`` are log-transformed. ``return`` is the minute's largest move from the previous
    close, in basis points, divided by the square root of the elapsed minutes so that trading gaps are not flagged.
    """
    daily_window = Window.partitionBy(utc_date("ts"), "symbol").orderBy("ts")
    previous_close = coalesce(lag("close").over(daily_window), "open")
    elapsed = coalesce(
        (micros("ts") - micros(lag("ts").over(daily_window))) / MINUTE, lit(1)
    )
    high_return, low_return = (
        log(col(name) / col("before")) for name in ("high", "low")
    )
    scaled_return = (
        BASIS_POINTS
        * when(high_return > -low_return, high_return).otherwise(low_return)
        / sqrt("elapsed")
    )
    trade_measures = candles(trades, "1min", dense=False).withColumns(
        {"before": previous_close, "elapsed": elapsed}
    )
    trade_measures = trade_measures.select(
        *_MINUTE_KEY, log("volume").alias("volume"), scaled_return.alias("return")
    )

    quote_measures = quotes.groupBy("symbol", floor_time("ts", MINUTE).alias("ts")).agg(
        log1p(avg(spread_bps())).alias("spread"),
        log(avg(col("bid_qty_1") + col("ask_qty_1"))).alias("depth"),
    )
    trade_measures, quote_measures = (
        df.unpivot(_MINUTE_KEY, None, "measure", "value")
        for df in (trade_measures, quote_measures)
    )
    return trade_measures.unionByName(quote_measures).filter(is_finite("value"))


def learn_baselines(measures: DataFrame, folder: Folder) -> None:
    """Save the median (``usual``) and ``deviation`` per symbol and measure, using quantiles to be robust to outliers."""
    p05, median, p95 = (
        percentile_approx("value", [0.05, 0.5, 0.95], 1000)[index] for index in range(3)
    )
    deviation = when(p95 > p05, (p95 - p05) / _NORMAL_RANGE).otherwise(
        stddev_pop("value")
    )
    baselines = measures.groupBy("symbol", "measure").agg(
        median.alias("usual"), deviation.alias("deviation")
    )
    baselines.write.parquet(folder.path)


def rank_anomalies(
    measures: DataFrame, folder: Folder, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the minutes where any measure reaches the threshold, ranked per symbol in ``position``, highest first.

    ``score`` is the largest absolute z-score and ``reason`` its measure. The ``*_z`` columns hold all four, signed.
    """
    baselines = measures.sparkSession.read.parquet(folder.path)
    z_score = try_divide(col("value") - col("usual"), "deviation")
    measure_names = ("volume", "return", "spread", "depth")
    z_columns = [
        F.max(when(col("measure") == name, z_score)).alias(f"{name}_z")
        for name in measure_names
    ]
    joined = measures.join(baselines, ["symbol", "measure"])
    scores = joined.groupBy(*_MINUTE_KEY).agg(
        F.max(F.abs(z_score)).alias("score"), *z_columns
    )
    reason = coalesce(
        *(when(F.abs(f"{name}_z") == col("score"), name) for name in measure_names)
    )
    anomalies = scores.filter(col("score") >= threshold).withColumns(
        {"reason": reason, "weakness": -col("score")}
    )
    ranked = with_distributed_position(anomalies, ["symbol"], ["weakness", "ts"])
    return ranked.select(
        "symbol",
        "position",
        "ts",
        "score",
        "reason",
        *(f"{name}_z" for name in measure_names),
    )

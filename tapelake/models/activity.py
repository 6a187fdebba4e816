"""One-hour-ahead forecasts of each symbol's trade count."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    sin,
    weekday,
)

from tapelake.folders import Folder
from tapelake.functions.numbers import floor_div, zero_if_null
from tapelake.functions.time import (
    HOUR,
    TimestampLike,
    from_micros,
    micros,
    time_literal,
)
from tapelake.operators.candles import with_empty_periods

_RECENT_HOURS = (1, 3, 24)
_LEVEL_HOURS = 7 * 24
_PROFILE_DAYS = 28
_UNTRAINED = "UNTRAINED"


def hourly_activity(trades: DataFrame) -> DataFrame:
    """Return ``trade_count`` and point-in-time features per symbol and hour, excluding each symbol's first hour.

    Counts are modelled on a log scale, as a deviation from ``level``, the symbol's mean over the past week. This
    lets one model cover both high- and low-activity symbols. ``signals`` holds the recent deviations, the symbol's
    hour-of-day average, and calendar features. The windows process one row per hour, regardless of trade volume.
    """
    counts = trades.groupBy(
        floor_div(micros("ts"), HOUR).alias("period"), "symbol"
    ).count()
    hourly_counts = with_empty_periods(counts, ["symbol"]).select(
        "symbol",
        from_micros(col("period") * HOUR).alias("hour_start"),
        zero_if_null("count").alias("trade_count"),
        log1p(zero_if_null("count")).alias("log_count"),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    hour_of_day_window = Window.partitionBy("symbol", hour("hour_start")).orderBy(
        "hour_start"
    )

    def trailing_mean(num_rows: int, window=symbol_window) -> Column:
        return avg("log_count").over(window.rowsBetween(-num_rows, -1))

    level = col("level")
    trailing_means = [
        *map(trailing_mean, _RECENT_HOURS),
        trailing_mean(_PROFILE_DAYS, hour_of_day_window),
    ]
    angle = hour("hour_start") * (2 * math.pi / 24)
    is_weekend = (weekday("hour_start") >= 5).cast("double")
    calendar_terms = [
        sin(angle),
        cos(angle),
        sin(2 * angle),
        cos(2 * angle),
        is_weekend,
    ]
    # Scale down calendar features for low-activity symbols, which show little seasonality on the log scale.
    activity_weight = -expm1(-level)
    signals = array(
        *(zero_if_null(mean - level) for mean in trailing_means),
        *(term * activity_weight for term in calendar_terms)
    )
    features = hourly_counts.withColumn(
        "level", trailing_mean(_LEVEL_HOURS)
    ).withColumn("signals", signals)
    return features.filter(level.isNotNull())


def train_activity_model(
    features: DataFrame, cutoff: TimestampLike, folder: Folder
) -> None:
    """Fit and save a ridge regression on the hours before ``cutoff``."""
    training = features.filter(col("hour_start") < time_literal(cutoff)).select(
        array_to_vector("signals").alias("features"),
        (col("log_count") - col("level")).alias("label"),
    )
    if training.isEmpty():
        folder.mark(_UNTRAINED)
    else:
        LinearRegression(solver="normal", regParam=1e-3).fit(training).save(folder.path)


def forecast_activity(features: DataFrame, folder: Folder) -> DataFrame:
    """Return the saved model's hourly ``forecast``, falling back to the symbol's level if it had no training data."""
    if (folder / _UNTRAINED).exists():
        predictions = features.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegressionModel.load(folder.path)
        predictions = model.transform(
            features.withColumn("features", array_to_vector("signals"))
        )
    forecast = greatest(expm1(col("level") + col("prediction")), lit(0.0))
    return predictions.select(
        "symbol", "hour_start", "trade_count", forecast.alias("forecast")
    )

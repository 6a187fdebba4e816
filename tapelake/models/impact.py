"""Hourly price impact of net taker buying, per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tapelake.functions.market import BASIS_POINTS, taker_sign
from tapelake.functions.numbers import floor_div
from tapelake.functions.time import HOUR, micros
from tapelake.schemas import TRADE_ORDER


def fit_price_impact(trades: DataFrame, min_hours: int = 10) -> DataFrame:
    """Fit a per-symbol least-squares regression of hourly log return, in basis points, on the net share of buys.

    Hours with a single trade are excluded. All symbols are fitted in one aggregation. The fit is null if the share
    is constant, and ``r_squared`` is also null if the return is constant.
    """
    sort_key = struct(*TRADE_ORDER)
    hourly_stats = trades.groupBy(floor_div(micros("ts"), HOUR), "symbol").agg(
        count("*").alias("trades"),
        avg(taker_sign()).alias("share"),
        (
            BASIS_POINTS * log(max_by("price", sort_key) / min_by("price", sort_key))
        ).alias("move"),
    )
    share_varies, move_varies = (
        F.min(name) < F.max(name) for name in ("share", "move")
    )
    fits = (
        hourly_stats.filter(col("trades") > 1)
        .groupBy("symbol")
        .agg(
            count("*").alias("hour_count"),
            when(share_varies, regr_slope("move", "share")).alias("slope"),
            when(share_varies, regr_intercept("move", "share")).alias("intercept"),
            when(share_varies & move_varies, regr_r2("move", "share")).alias(
                "r_squared"
            ),
        )
    )
    return fits.filter(col("hour_count") >= min_hours)

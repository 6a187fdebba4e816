"""Execution cost metrics and time-bucketed summaries from trades joined to quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    shiftright,
    struct,
    try_divide,
)

from tapelake.functions.market import BASIS_POINTS, mid_price, spread_bps, taker_sign
from tapelake.functions.time import MINUTE, SECOND, floor_time, utc_date
from tapelake.operators.ordering import ID_BLOCK_BITS
from tapelake.operators.temporal import asof_join
from tapelake.schemas import TRADE_ORDER

MAX_QUOTE_AGE = MINUTE
IMPACT_HORIZON = 30 * SECOND


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, max_age: int = MAX_QUOTE_AGE
) -> DataFrame:
    """Add a ``quote`` struct with the symbol's latest quote at or before each trade, null if older than ``max_age``."""
    return asof_join(
        trades,
        quotes,
        "quote",
        tolerance=max_age,
        salt=shiftright("agg_trade_id", ID_BLOCK_BITS),
    )


def daily_execution_costs(
    trades: DataFrame, quotes: DataFrame, horizon: int = IMPACT_HORIZON
) -> DataFrame:
    """Compute the quantity-weighted effective spread and price impact per symbol and day, in basis points.

    Effective spread is what takers paid relative to the prevailing mid price. Price impact is how far the mid had
    moved in the taker's direction at the first quote after ``horizon``.
    """
    mids = quotes.select("symbol", "ts", mid_price().alias("mid"))
    trade_totals = trades.groupBy("ts", "symbol", "price", "is_buyer_maker").agg(
        count("*").alias("trades"), F.sum("quantity").alias("quantity")
    )
    with_prior_mid = asof_join(trade_totals, mids, "before", tolerance=MAX_QUOTE_AGE)
    quoted_trades = with_prior_mid.filter(col("before").isNotNull())
    with_future_mid = asof_join(
        quoted_trades, mids, "after", tolerance=MAX_QUOTE_AGE, gap=horizon, forward=True
    )

    mid = col("before.mid")
    future_mid = col("after.mid")
    quantity = col("quantity")
    effective_spread = 2 * BASIS_POINTS * taker_sign() * (col("price") - mid) / mid
    price_impact = BASIS_POINTS * taker_sign() * (future_mid - mid) / mid
    has_future_mid = future_mid.isNotNull().cast("int")
    return with_future_mid.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.sum("trades").alias("quoted_trades"),
        try_divide(F.sum(quantity * effective_spread), F.sum(quantity)).alias(
            "effective_bps"
        ),
        F.sum(has_future_mid * col("trades")).alias("followed_trades"),
        try_divide(
            F.sum(quantity * price_impact), F.sum(has_future_mid * quantity)
        ).alias("impact_bps"),
    )


def build_market_grid(
    trades: DataFrame, quotes: DataFrame, bucket_width: int = 5 * MINUTE
) -> DataFrame:
    """Aggregate trades and quotes per symbol and time bucket, then full outer join them without forward filling."""
    bucket = floor_time("ts", bucket_width).alias("bucket")
    trade_stats = trades.groupBy(bucket, "symbol").agg(
        count("*").alias("trade_count"),
        max_by("price", struct(*TRADE_ORDER)).alias("close"),
        F.sum("quantity").alias("volume"),
    )
    quote_stats = quotes.groupBy(bucket, "symbol").agg(
        count("*").alias("quote_count"),
        max_by(mid_price(), "ts").alias("last_mid"),
        avg(spread_bps()).alias("avg_spread_bps"),
        avg("imbalance").alias("avg_imbalance"),
    )
    grid = trade_stats.join(quote_stats, ["bucket", "symbol"], "full").fillna(
        0, ["trade_count", "volume", "quote_count"]
    )
    return grid.select(
        "symbol", col("bucket").alias("ts"), *grid.drop("bucket", "symbol").columns
    )

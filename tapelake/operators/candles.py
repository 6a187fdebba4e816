"""OHLCV candles at any timeframe."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    nanvl,
    sequence,
    struct,
    when,
)

from tapelake.folders import stage
from tapelake.functions.numbers import floor_to, zero_if_null
from tapelake.functions.time import DAY, floor_time, micros
from tapelake.functions.timeframes import parse_timeframe
from tapelake.schemas import OHLCV, TRADE_ORDER
from tapelake.session import shuffle_partitions

_GRID_CHUNK = 4096


def candle_merge_aggregates(
    open_order_column: str = "opened", close_order_column: str = "closed"
) -> list[Column]:
    """Return aggregate expressions that merge candles, ordering opens and closes by the given columns."""
    return [
        min_by("open", open_order_column).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", close_order_column).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def candles(
    trades: DataFrame,
    timeframe: str = "1h",
    *,
    dense: bool = True,
    last: int | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Build candles for a single timeframe; see ``multi_timeframe_candles``."""
    return multi_timeframe_candles(
        trades, [timeframe], dense=dense, last=last, order=order
    ).drop("timeframe")


def multi_timeframe_candles(
    trades: DataFrame,
    timeframes: Sequence[str],
    *,
    dense: bool = True,
    last: int | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Build candles per timeframe and symbol, or as a single series if the trades have no ``symbol`` column.

    Open and close are determined by ``order``, which defaults to the timestamp and, if present, the trade id. With
    ``dense``, gaps between a series' first and last periods are filled with null prices and volume 0, and ``last``
    keeps only that many trailing periods, including empty ones. An interval that doesn't evenly divide a day is
    anchored at midnight of the series' first day. Null and NaN values are ignored.

    Trades are aggregated once at the finest required grain, then rolled up to every timeframe.
    """
    if last is not None and (last < 1 or not dense):
        raise ValueError("last must be positive and applies to dense candles only")
    specs = [parse_timeframe(name) for name in dict.fromkeys(timeframes)]
    order = order or [name for name in TRADE_ORDER if name in trades.columns]
    has_symbol = "symbol" in trades.columns
    grain = math.gcd(*(spec.grain for spec in specs))

    base_candles = _finest_candles(
        trades if has_symbol else trades.withColumn("symbol", lit("")), grain, order
    )
    if any(spec.anchored for spec in specs):
        base_candles = stage(base_candles)
        base_candles = base_candles.join(
            base_candles.groupBy("symbol").agg(
                floor_to(F.min("start"), DAY).alias("origin")
            ),
            "symbol",
        )
    else:
        base_candles = base_candles.withColumn("origin", lit(0).cast("long"))

    origin = col("origin")
    periods = [
        struct(
            lit(spec.name).alias("timeframe"),
            spec.period(col("start"), origin).alias("period"),
        )
        for spec in specs
    ]
    result = base_candles.select("*", inline(array(*periods)))
    if any(spec.width != grain for spec in specs):
        result = result.groupBy("period", "timeframe", "symbol", "origin").agg(
            *candle_merge_aggregates("start", "start")
        )
    if dense:
        result = with_empty_periods(result, ["timeframe", "symbol", "origin"], last)

    labels = (
        when(col("timeframe") == spec.name, spec.label(col("period"), origin))
        for spec in specs
    )
    result = result.withColumns(
        {"ts": coalesce(*labels), "volume": zero_if_null("volume")}
    )
    return result.select("timeframe", *(["symbol"] if has_symbol else []), "ts", *OHLCV)


def closing_prices(trades: DataFrame, bucket_width: int) -> DataFrame:
    """Return ``symbol``, ``ts`` and ``close`` for each non-empty, midnight-aligned time bucket."""
    return _finest_candles(trades, bucket_width, TRADE_ORDER).select(
        "symbol", "ts", "close"
    )


def with_empty_periods(
    df: DataFrame, key_columns: Sequence[str], last: int | None = None
) -> DataFrame:
    """Fill gaps in each series' integer ``period`` with null rows, generated in chunks across parallel tasks."""
    bounds = df.groupBy(*key_columns).agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    first_period = (
        col("first") if last is None else greatest("first", col("last") - (last - 1))
    )
    chunks = bounds.withColumn(
        "chunk", explode(sequence(first_period, "last", lit(_GRID_CHUNK).cast("long")))
    )
    chunks = chunks.repartition(
        shuffle_partitions(df.sparkSession), "chunk", *key_columns
    )
    chunk_periods = sequence("chunk", least(col("chunk") + (_GRID_CHUNK - 1), "last"))
    return chunks.select(*key_columns, explode(chunk_periods).alias("period")).join(
        df, ["period", *key_columns], "left"
    )


def _finest_candles(
    trades: DataFrame, bucket_width: int, order: Sequence[str]
) -> DataFrame:
    price, quantity = (nanvl(name, lit(None)) for name in ("price", "quantity"))
    sort_key = when(price.isNotNull(), struct(*order))
    return (
        trades.withColumns({"price": price, "quantity": quantity, "key": sort_key})
        .groupBy(floor_time("ts", bucket_width).alias("ts"), "symbol")
        .agg(
            min_by("price", "key").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "key").alias("close"),
            F.sum("quantity").alias("volume"),
        )
        .withColumn("start", micros("ts"))
    )

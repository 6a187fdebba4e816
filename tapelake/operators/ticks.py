"""Tick sizes: the price bucket widths used to aggregate a symbol's depth and volume."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    rint,
    size,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

from tapelake.functions import ColumnOrName, as_column
from tapelake.functions.numbers import floor_to, is_positive
from tapelake.schemas import TICK_CONFIG

# Bucket widths, in quote currency, that apply when no configuration is given.
DEFAULT_TICK_SIZES = {
    "BTCUSDT": (10, 50, 100, 1000),
    "ETHUSDT": (1, 10),
    "BNBUSDT": (0.1, 1),
    "SOLUSDT": (0.01, 0.1, 1),
    "ADAUSDT": (0.0001, 0.001),
    "XRPUSDT": (0.001, 0.01),
}
FALLBACK_TICK = 1.0

_DECIMALS = 8
_FIXED_POINT_SCALE = 10**_DECIMALS
# Below this limit a double is accurate to eight decimals, so fixed-point integers can replace the much slower DecimalType.
_FIXED_POINT_LIMIT = 1e7
# Two digits below Spark's maximum precision; any higher and a subtraction would lose a decimal place.
_EXACT_DECIMAL = DecimalType(36, _DECIMALS)

TickSizes = DataFrame | Mapping[str, Sequence[float]] | None


def tick_table(spark: SparkSession, tick_sizes: TickSizes = None) -> DataFrame:
    """Return ``symbol`` and ``tick_sizes`` from a DataFrame or mapping, which replaces the defaults entirely."""
    if isinstance(tick_sizes, DataFrame):
        return tick_sizes
    by_symbol = tick_sizes or DEFAULT_TICK_SIZES
    ticks = pa.array(by_symbol.values(), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"symbol": list(by_symbol), "tick_sizes": ticks}), TICK_CONFIG
    )


def with_allowed_ticks(df: DataFrame, tick_sizes: TickSizes) -> DataFrame:
    """Add ``ticks``: the symbol's distinct positive tick sizes rounded to eight decimals, or the fallback if it has none."""
    return _with_ticks(df, _configured_ticks(df.sparkSession, tick_sizes))


def with_all_ticks(df: DataFrame, tick_sizes: TickSizes) -> DataFrame:
    """Like ``with_allowed_ticks``, but concatenate each symbol's config entries so the join does not duplicate rows."""
    grouped = _configured_ticks(df.sparkSession, tick_sizes).groupBy("symbol")
    combined = grouped.agg(flatten(collect_list(_ticks_or_fallback())).alias("ticks"))
    # Rebalance because Spark can't split skewed join partitions while the other side keeps the groupBy partitioning.
    return _with_ticks(df, combined.hint("rebalance"))


def explode_ticks(df: DataFrame, tick_sizes: TickSizes | str) -> DataFrame:
    """Explode each row into one row per allowed ``tick_size``. Pass a column name to use an existing array of ticks."""
    if isinstance(tick_sizes, str):
        return df.withColumn("tick_size", explode(tick_sizes))
    return with_allowed_ticks(df, tick_sizes).select(
        *df.columns, explode("ticks").alias("tick_size")
    )


def bucket_price(price: ColumnOrName, *, exact_ticks: bool = True) -> Column:
    """Round a string or numeric price to eight decimals and floor it to a multiple of the row's ``tick_size``.

    Decimal arithmetic leaves exact multiples of the tick size unchanged. With ``exact_ticks=False``, floating-point
    arithmetic is used instead, so 1.0 at tick size 0.1 is floored to 0.9; use this only to match legacy data.
    """
    float_price = as_column(price).cast("double")
    tick = col("tick_size")
    float_bucket = rint(floor_to(float_price, tick) / tick) * tick
    if not exact_ticks:
        return float_bucket
    fixed_bucket = (
        floor_to(
            *(floor(value * _FIXED_POINT_SCALE + 0.5) for value in (float_price, tick))
        )
        / _FIXED_POINT_SCALE
    )
    decimal_bucket = floor_to(
        *(value.try_cast(_EXACT_DECIMAL) for value in (as_column(price), tick))
    ).cast("double")
    return coalesce(
        when(greatest(F.abs(float_price), tick) < _FIXED_POINT_LIMIT, fixed_bucket),
        decimal_bucket,
        float_bucket,
    )


def _configured_ticks(spark: SparkSession, tick_sizes: TickSizes) -> DataFrame:
    rounded = transform("tick_sizes", lambda tick: F.round(tick, _DECIMALS))
    valid_ticks = array_distinct(F.filter(rounded, lambda tick: is_positive(tick)))
    return tick_table(spark, tick_sizes).select("symbol", valid_ticks.alias("ticks"))


def _with_ticks(df: DataFrame, tick_config: DataFrame) -> DataFrame:
    return df.join(tick_config, "symbol", "left").withColumn(
        "ticks", _ticks_or_fallback()
    )


def _ticks_or_fallback() -> Column:
    return when(size("ticks") > 0, col("ticks")).otherwise(array(lit(FALLBACK_TICK)))

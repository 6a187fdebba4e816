"""Data quality reports for stored data and its source feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    lag,
    struct,
    try_subtract,
    when,
)

from tapelake.folders import stage
from tapelake.functions.numbers import zero_if_null
from tapelake.functions.time import (
    HOUR,
    floor_time,
    from_millis,
    seconds_between,
    utc_date,
)
from tapelake.operators.ordering import ID_BLOCK_BITS, with_overlapping_blocks
from tapelake.operators.quantiles import exact_quantiles
from tapelake.operators.versions import select_deduplicated_trades
from tapelake.schemas import FAILED, MALFORMED, TRADE_COLUMNS, TRADE_KEY

_DAY_KEY = ["trade_date", "symbol"]


def count_duplicates(write_log: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count, per symbol, the rows that keep-last deduplication would drop and the keys with conflicting values."""
    versions = write_log.groupBy(*write_log.drop("write_seq").columns).agg(
        count("*").alias("writes")
    )
    key_counts = versions.groupBy(*key_columns).agg(
        F.sum("writes").alias("writes"), count("*").alias("versions")
    )
    return key_counts.groupBy("symbol").agg(
        F.sum("writes").alias("total_rows"),
        count("*").alias("distinct_keys"),
        (F.sum("writes") - count("*")).alias("dropped_rows"),
        count_if(col("writes") > 1).alias("repeated_keys"),
        count_if(col("versions") > 1).alias("conflicting_keys"),
    )


def find_sequence_breaks(trades: DataFrame) -> DataFrame:
    """Find trades with an inverted fill id range, or with non-contiguous fills or an earlier time than the prior id."""
    valid_trades = trades.filter(col("agg_trade_id") > 0)
    blocks = with_overlapping_blocks(
        valid_trades, col("agg_trade_id") - 1, 2**ID_BLOCK_BITS, back=1
    )
    id_window = Window.partitionBy("block", "symbol").orderBy("agg_trade_id")

    def lag_if_consecutive(name: str) -> Column:
        return when(
            lag("agg_trade_id").over(id_window) == col("agg_trade_id") - 1,
            lag(name).over(id_window),
        )

    first_fill = col("first_trade_id")
    previous_fill = lag_if_consecutive("last_trade_id")
    flags = {
        "fills_inverted": first_fill > col("last_trade_id"),
        "fills_broken": previous_fill.isNotNull()
        & ~try_subtract(first_fill, previous_fill).eqNullSafe(1),
        "time_reversed": col("ts") < lag_if_consecutive("ts"),
    }
    flagged = (
        blocks.withColumns(flags)
        .filter("is_home")
        .select("symbol", "agg_trade_id", *flags)
        .fillna(False)
    )
    return flagged.filter(
        col("fills_inverted") | col("fills_broken") | col("time_reversed")
    )


def feed_health(decoded_pages: DataFrame) -> DataFrame:
    """Report page failure counts and the age of fetched trades, per symbol and fetch hour."""
    trade_times = col("records.epoch_ms")
    pages = decoded_pages.select(
        "page_id",
        "symbol",
        "fetched_at",
        "problem",
        array_size("records").alias("records"),
        seconds_between(from_millis(array_max(trade_times)), "fetched_at").alias(
            "min_age"
        ),
        seconds_between(from_millis(array_min(trade_times)), "fetched_at").alias(
            "max_age"
        ),
    ).distinct()
    return pages.groupBy(
        "symbol", floor_time("fetched_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("page_count"),
        count_if(col("problem") == FAILED).alias("failed_pages"),
        count_if(col("problem") == MALFORMED).alias("malformed_pages"),
        count_if(col("records") == 0).alias("empty_pages"),
        zero_if_null(F.sum("records")).alias("record_count"),
        F.min("min_age").alias("min_age_seconds"),
        F.max("max_age").alias("max_age_seconds"),
    )


def daily_medians(trades: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` per symbol and ``trade_date``."""
    return exact_quantiles(
        trades.withColumn("trade_date", utc_date("ts")),
        _DAY_KEY,
        "price",
        {"median_price": 0.5},
    )


def find_price_outliers(
    trades: DataFrame, medians: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Find trades whose price differs from the daily median by more than a multiplicative ``factor``."""
    price = col("price")
    median = col("median_price")
    return (
        trades.withColumn("trade_date", utc_date("ts"))
        .join(medians, _DAY_KEY)
        .filter((price > median * factor) | (price < median / factor))
        .select("symbol", "agg_trade_id", "ts", "price", "median_price")
    )


def find_replica_drift(source_log: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare a replica with its source and return trades that are extra, different, or missing within its time range.

    A replica covers only part of the history, so only that range of the source's write log is deduplicated.
    """
    bounds = stage(
        replica.groupBy("symbol").agg(
            F.min("ts").alias("first_time"),
            F.max("ts").alias("last_time"),
            F.min("agg_trade_id").alias("lowest_id"),
            F.max("agg_trade_id").alias("highest_id"),
        )
    )
    in_time_range = col("ts").between(col("first_time"), col("last_time"))
    in_bounds = in_time_range | col("agg_trade_id").between(
        col("lowest_id"), col("highest_id")
    )
    source = select_deduplicated_trades(
        source_log, lambda df: df.join(bounds, "symbol").filter(in_bounds)
    )

    values = struct(*(name for name in TRADE_COLUMNS if name not in TRADE_KEY))
    source_values = source.select(
        *TRADE_KEY, values.alias("source"), in_time_range.alias("expected")
    )
    joined = source_values.join(
        replica.select(*TRADE_KEY, values.alias("replica")), list(TRADE_KEY), "full"
    )
    problem = (
        when(col("source").isNull(), "extra")
        .when(col("replica").isNull() & col("expected"), "missing")
        .when(col("source") != col("replica"), "different")
    )
    return joined.filter(problem.isNotNull()).select(
        "symbol",
        "agg_trade_id",
        problem.alias("problem"),
        col("source.ts").alias("source_time"),
        col("replica.ts").alias("replica_time"),
    )

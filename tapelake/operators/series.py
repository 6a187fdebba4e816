"""Moving averages, returns and volatility of closing prices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lag,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sqrt,
    struct,
)

from tapelake.functions.numbers import floor_div, zero_if_null
from tapelake.functions.time import micros, utc_date

# Weights within a block are limited to e**200, so multiplying by a price cannot overflow a double.
_LARGEST_LOG_WEIGHT = 200
# Weights below e**-746 underflow to 0 as doubles, so rows that old do not affect the result.
_SMALLEST_LOG_WEIGHT = -746


def with_ema(closes: DataFrame, width: int, spans: Sequence[int]) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of each symbol's closes, seeded with its first close.

    ``closes`` must have at most one row per symbol and bucket of ``width`` microseconds; missing rows cause no decay.
    The recurrence is linear, so each time block's EMA is computed independently, as if the series began there, and
    then corrected by a decaying offset from the true EMA at the block start. Only one summary row per block is
    processed sequentially: about one per day for one-minute closes, regardless of trade volume. Values are computed
    relative to the close, so a constant price gives an exactly constant EMA.
    """
    if min(spans) < 2:
        raise ValueError(f"A span must be at least 2, got {min(spans)}")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    rows_per_block = int(_LARGEST_LOG_WEIGHT / -math.log(min(decays.values())))
    close, step = col("close"), col("step")

    block_window = Window.partitionBy("block", "symbol").orderBy("ts")
    indexed_closes = closes.withColumn(
        "block", floor_div(micros("ts"), width * rows_per_block)
    ).withColumns(
        {
            "step": row_number().over(block_window),
            "fall": zero_if_null(lag(close).over(block_window) - close),
        }
    )

    def compute_local_ema(decay: float) -> Column:
        return close + F.pow(decay, step) * F.sum(
            col("fall") * F.pow(decay, 1 - step)
        ).over(block_window)

    local_emas = indexed_closes.withColumns(
        {name: compute_local_ema(decay) for name, decay in decays.items()}
    )
    offsets = _ema_offsets_at_block_starts(local_emas, decays, rows_per_block)
    corrected = {
        name: col(name) + F.pow(decay, step) * col(f"{name}_lead")
        for name, decay in decays.items()
    }
    return (
        local_emas.join(offsets, ["block", "symbol"], "left")
        .withColumns(corrected)
        .select(*closes.columns, *decays)
    )


def _ema_offsets_at_block_starts(
    local_emas: DataFrame, decays: dict[str, float], rows_per_block: int
) -> DataFrame:
    """Compute ``<name>_lead`` per block and EMA: the true EMA just before the block minus the block's first close."""
    summaries = local_emas.groupBy("block", "symbol").agg(
        F.max("step").alias("steps"),
        min_by("close", "step").alias("first"),
        *(max_by(name, "step").alias(name) for name in decays),
    )
    steps_before = F.sum("steps").over(
        Window.partitionBy("symbol").orderBy("block")
    ) - col("steps")
    lookback_rows = rows_per_block + math.ceil(
        _SMALLEST_LOG_WEIGHT / math.log(max(decays.values()))
    )
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("steps_before")
        .rangeBetween(-lookback_rows, -1)
    )
    prior_blocks = collect_list(struct("steps", "first", *decays)).over(lookback_window)
    with_history = summaries.withColumn("steps_before", steps_before).withColumn(
        "earlier", prior_blocks
    )

    def compute_start_offset(name: str, decay: float) -> Column:
        def update_ema(ema: Column, summary: Column) -> Column:
            return summary[name] + F.pow(decay, summary["steps"]) * zero_if_null(
                ema - summary["first"]
            )

        return zero_if_null(
            aggregate("earlier", lit(None).cast("double"), update_ema) - col("first")
        )

    offsets = [
        compute_start_offset(name, decay).alias(f"{name}_lead")
        for name, decay in decays.items()
    ]
    return with_history.select("block", "symbol", *offsets)


def log_returns(closes: DataFrame, width: int) -> DataFrame:
    """Add ``log_return`` relative to the immediately preceding bucket, or null if that bucket has no close."""
    previous_closes = closes.select(
        "symbol", (micros("ts") + width).alias("_at"), col("close").alias("_previous")
    )
    joined = closes.withColumn("_at", micros("ts")).join(
        previous_closes, ["_at", "symbol"], "left"
    )
    return joined.select(
        *closes.columns, log(col("close") / col("_previous")).alias("log_return")
    )


def daily_volatility(closes: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and UTC day: the square root of the sum of squared intraday log returns."""
    dated_closes = closes.withColumn("trade_date", utc_date("ts"))
    previous_close = lag("close").over(
        Window.partitionBy("trade_date", "symbol").orderBy("ts")
    )
    log_return = col("log_return")
    return (
        dated_closes.withColumn("log_return", log(col("close") / previous_close))
        .groupBy("symbol", "trade_date")
        .agg(
            count(log_return).alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )

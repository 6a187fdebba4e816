"""As-of joins and rolling sums, partitioned by symbol and short time block."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, last, lit, pmod, struct, when

from tapelake.functions.numbers import floor_div, zero_if_null
from tapelake.functions.time import MINUTE, SECOND, micros
from tapelake.operators.ordering import TIME_BLOCK, with_overlapping_blocks
from tapelake.operators.versions import union_all


def asof_join(
    df: DataFrame,
    events: DataFrame,
    output_col: str,
    *,
    tolerance: int,
    gap: int = 0,
    forward: bool = False,
    salt: Column | None = None,
) -> DataFrame:
    """Add the struct ``output_col``: the symbol's nearest event between ``gap`` and ``gap + tolerance`` microseconds
    before each row, or after it if ``forward``. Both bounds are inclusive; the struct is null if no event matches.

    Events must be unique per symbol and timestamp. If rows may be skewed toward one block, pass a ``salt`` to split
    them; the block's events are then replicated for each salt value in that block.
    """
    time_key = -micros("ts") if forward else micros("ts")
    block_width = max(TIME_BLOCK, tolerance)
    lookup = events.select(
        "symbol",
        time_key.alias("_at"),
        struct(*events.drop("symbol").columns).alias(output_col),
    )
    lookup = with_overlapping_blocks(
        lookup, col("_at"), block_width, back=tolerance
    ).withColumn("_asks", lit(False))
    probes = df.withColumns({"_at": time_key - gap, "_asks": lit(True)}).withColumn(
        "block", floor_div("_at", block_width)
    )
    partition_cols = ["block", "symbol"]
    if salt is not None:
        probes = probes.withColumn("_salt", salt)
        lookup = lookup.join(
            probes.select(*partition_cols, "_salt").distinct(), partition_cols
        )
        partition_cols.append("_salt")

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_at", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event_age = col("_at") - F.max(when(~col("_asks"), col("_at"))).over(running_window)
    matched_event = when(
        event_age <= tolerance, last(output_col, ignorenulls=True).over(running_window)
    )
    return (
        union_all([probes, lookup])
        .withColumn(output_col, matched_event)
        .filter("_asks")
        .select(*df.columns, output_col)
    )


def trailing_sums(df: DataFrame, value_cols: Sequence[str], width: int) -> DataFrame:
    """Replace each of ``value_cols`` with its per-symbol rolling sum over ``(ts - width, ts]``.

    Rows must be unique per symbol and timestamp. Time is split into blocks of at most a minute, so a window consists
    of a suffix of one block, some full blocks and a prefix of the row's own block. The prefix and suffix are running
    sums, which keeps the cost linear and avoids subtraction, which would lose precision on small values after large ones.
    """
    if width <= 0 or width % SECOND:
        raise ValueError(
            f"The width must be a whole number of seconds, got {width} microseconds"
        )
    block_width = math.gcd(width // 2, MINUTE)
    lookback_blocks = width // block_width
    bucketed = df.withColumn("_at", micros("ts")).withColumns(
        {
            "block": floor_div("_at", block_width),
            "_offset": pmod("_at", lit(block_width)),
        }
    )

    block_totals = bucketed.groupBy("block", "symbol").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    middle_window = (
        Window.partitionBy("symbol")
        .orderBy("block")
        .rangeBetween(1 - lookback_blocks, -1)
    )
    middle_cols = [
        F.sum(name).over(middle_window).alias(f"_middle_{name}") for name in value_cols
    ]
    middle_sums = block_totals.select("block", "symbol", *middle_cols)

    # Replicate each row to the block in which it expires from the window.
    is_original = col("_is_own")
    replicated = bucketed.withColumn("_is_own", explode(lit([True, False])))
    replicated = replicated.withColumn(
        "block", col("block") + when(is_original, 0).otherwise(lookback_blocks)
    )
    block_window = Window.partitionBy("block", "symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_offset")
    suffix_window = block_window.orderBy(desc("_offset"), desc(is_original))

    def sum_partial_blocks(name: str) -> Column:
        original = when(is_original, col(name))
        expiring = when(~is_original, col(name))
        return F.sum(original).over(prefix_window) + zero_if_null(
            F.sum(expiring).over(suffix_window)
        )

    partial_sums = replicated.withColumns(
        {name: sum_partial_blocks(name) for name in value_cols}
    ).filter(is_original)
    rolling_sums = {
        name: col(name) + zero_if_null(f"_middle_{name}") for name in value_cols
    }
    return (
        partial_sums.join(middle_sums, ["block", "symbol"], "left")
        .withColumns(rolling_sums)
        .select(df.columns)
    )

"""Gap detection for each symbol's trade ids and snapshot timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_subtract,
    when,
    zip_with,
)

from tapelake.functions.numbers import floor_div, zero_if_null
from tapelake.functions.time import SECOND, micros, seconds_between
from tapelake.operators.ordering import ID_BLOCK_BITS, TIME_BLOCK, pair_consecutive_rows
from tapelake.schemas import TRADE_KEY

# Books are polled every 30 seconds, so a gap of more than 1.5 intervals indicates a missed poll.
MISSED_POLL_THRESHOLD = 45 * SECOND

_WORD_BITS = 64


def id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between each symbol's positive trade ids. Duplicate trades are allowed."""
    return find_gaps_between_runs(find_id_runs(trades.filter(col("agg_trade_id") > 0)))


def find_id_runs(trades: DataFrame) -> DataFrame:
    """Return runs of consecutive trade ids, from ``first_id`` to ``last_id``, split at id block boundaries.

    Ids are first packed into 64-bit bitmaps, so only one row is shuffled for up to 64 trades.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("agg_trade_id", _WORD_BITS).cast("int")
    )
    base_id = col("agg_trade_id").bitwiseAND(-_WORD_BITS).alias("base")
    bitmaps = trades.groupBy(base_id, "symbol").agg(bit_or(bit_mask).alias("bits"))

    def find_run_boundaries(neighbour_bits: Column, full_word_offset: int) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(neighbour_bits))
        offsets = F.filter(
            sequence(lit(0), lit(_WORD_BITS - 1)),
            lambda i: getbit(boundary_bits, i) == 1,
        )
        return when(col("bits") == -1, array(lit(full_word_offset))).otherwise(offsets)

    def build_run(start: Column, end: Column) -> Column:
        return struct(
            (col("base") + start).alias("first_id"),
            (col("base") + end).alias("last_id"),
        )

    starts = find_run_boundaries(shiftleft("bits", 1), 0)
    ends = find_run_boundaries(shiftrightunsigned("bits", 1), _WORD_BITS - 1)
    return merge_id_runs(
        bitmaps.select("symbol", inline(zip_with(starts, ends, build_run)))
    )


def merge_id_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping id runs (``first_id`` to ``last_id``). Each run must lie within one id block."""
    blocked_runs = runs.withColumn("block", shiftright("first_id", ID_BLOCK_BITS))
    window = Window.partitionBy("block", "symbol").orderBy("first_id", "last_id")
    previous_max_id = F.max("last_id").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = zero_if_null(
        (try_subtract("first_id", lit(1)) > previous_max_id).cast("int")
    )
    return (
        blocked_runs.withColumn("breaks", starts_new_run)
        .withColumn("run", F.sum("breaks").over(window))
        .groupBy("block", "symbol", "run")
        .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
        .drop("block", "run")
    )


def find_gaps_between_runs(runs: DataFrame) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and the missing id count for each gap between a symbol's disjoint runs."""
    pairs = pair_consecutive_rows(
        runs,
        ["symbol"],
        shiftright("first_id", ID_BLOCK_BITS),
        "first_id",
        ["first_id", "last_id"],
    )
    prev_id = col("previous_last_id")
    next_id = col("first_id")
    return pairs.filter(prev_id + 1 < next_id).select(
        "symbol",
        (prev_id + 1).alias("gap_start"),
        (next_id - 1).alias("gap_end"),
        (next_id - prev_id - 1).alias("missing_ids"),
    )


def with_boundary_times(gaps: DataFrame, write_log: DataFrame) -> DataFrame:
    """Add ``before_time`` and ``after_time``, taken from the latest writes of the two trades bounding each gap."""
    prev_id = col("gap_start") - 1
    next_id = col("gap_end") + 1

    def get_trade_time(trade_id: Column) -> Column:
        return max_by("ts", when(col("agg_trade_id") == trade_id, col("write_seq")))

    return (
        write_log.join(
            gaps.withColumn("agg_trade_id", explode(array(prev_id, next_id))),
            list(TRADE_KEY),
        )
        .groupBy(*gaps.columns)
        .agg(
            get_trade_time(prev_id).alias("before_time"),
            get_trade_time(next_id).alias("after_time"),
        )
    )


def snapshot_gaps(
    books: DataFrame, threshold: int = MISSED_POLL_THRESHOLD
) -> DataFrame:
    """Return the gaps longer than ``threshold`` microseconds between each symbol's consecutive snapshots."""
    snapshot_times = books.select("symbol", "ts").distinct()
    pairs = pair_consecutive_rows(
        snapshot_times, ["symbol"], floor_div(micros("ts"), TIME_BLOCK), "ts", ["ts"]
    )
    return pairs.filter(micros("ts") - micros("previous_ts") > threshold).select(
        "symbol",
        col("previous_ts").alias("gap_start"),
        col("ts").alias("gap_end"),
        seconds_between("previous_ts", "ts").alias("gap_seconds"),
    )

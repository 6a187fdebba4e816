"""Deduplication and upsert helpers for versioned rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    shiftright,
    when,
)

from tapelake.folders import stage
from tapelake.functions.numbers import zero_if_null
from tapelake.schemas import KEYS, TRADES

_CANDIDATE_BLOCK_BITS = 10
_WORD_BITS = 6


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key, treating nulls as lowest.

    Spark applies the window group limit before and after the shuffle, so most duplicates of a hot key are never shuffled.
    """
    return _first_row_per_key(
        df, key_cols, [desc_nulls_last(name) for name in order_by]
    )


def deduplicate_keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order_by``."""
    return _first_row_per_key(df, key_cols, order_by)


def standing(log: DataFrame, data_type: str) -> DataFrame:
    """Return the current rows of a write log: the latest write for each key."""
    return deduplicate_keep_last(log, KEYS[data_type], ["write_seq"])


def select_deduplicated_trades(
    log: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``filter_fn(standing(log))`` for a highly selective row-level filter without shuffling the whole log.

    The filter can't be pushed below the deduplication, because a matching write may be superseded by one that doesn't
    match. Instead it identifies small candidate blocks of ids, and only those blocks are deduplicated.
    """
    block = shiftright("agg_trade_id", _CANDIDATE_BLOCK_BITS).alias("_block")
    candidate_blocks = stage(filter_fn(log).select(block, "symbol").distinct())
    candidates = (
        log.select("*", block)
        .join(candidate_blocks, ["_block", "symbol"], "left_semi")
        .select(log.columns)
    )
    return filter_fn(standing(candidates, TRADES))


def flag_upsert_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Flag stored and ``_incoming`` rows: ``_matched`` if the key is on both sides, ``_dropped`` if also superseded.

    An incoming row replaces the stored rows with its key unless one has higher ``version_cols``. With ``version_cols``,
    incoming keys may be duplicated, and only the highest incoming version of each is returned. Keys containing a null
    never match, and neither do rows that differ in ``partition_cols``.
    """
    is_incoming = col("_incoming")
    has_null_key = reduce(or_, (col(name).isNull() for name in key_cols))
    df = df.withColumn("_apart", has_null_key & is_incoming)
    key_window = Window.partitionBy(
        *dict.fromkeys([*key_cols, *partition_cols]), "_apart"
    )
    if version_cols:
        key_window = key_window.orderBy(
            *(desc_nulls_last(name) for name in (*version_cols, "_incoming"))
        )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_matched = F.max(is_incoming).over(full_window) & ~F.min(is_incoming).over(
        full_window
    )
    if not version_cols:
        return (
            df.withColumn("_matched", is_matched)
            .withColumn("_dropped", col("_matched") & ~is_incoming)
            .drop("_apart")
        )
    incoming_count = count(when(is_incoming, 1)).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = df.withColumns(
        {
            "_matched": is_matched,
            "_rank": row_number().over(key_window),
            "_arrivals": incoming_count,
        }
    )
    flagged = ranked.filter("NOT _incoming OR _arrivals = 1").withColumn(
        "_dropped", expr("_matched AND _rank > 1")
    )
    return flagged.drop("_apart", "_rank", "_arrivals")


def locate_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], location_cols: Sequence[str]
) -> DataFrame:
    """Return the locations containing a key duplicated within or across locations. Keys containing a null are ignored.

    Trade ids are packed into bitmaps, so only one row is shuffled per 64 consecutive ids.
    """
    keyed = df.filter(
        ~reduce(or_, (col(name).isNull() for name in key_cols))
    ).withColumn("_bit", lit(1))
    if "agg_trade_id" in key_cols:
        keyed = keyed.withColumn(
            "_bit", expr(f"shiftleft(1L, int(agg_trade_id & {2**_WORD_BITS - 1}))")
        )
        keyed = keyed.withColumn("agg_trade_id", shiftright("agg_trade_id", _WORD_BITS))
    bitmaps = keyed.groupBy(*key_cols, *location_cols).agg(
        bit_or("_bit").alias("bits"), count("*").alias("rows")
    )
    key_window = Window.partitionBy(*key_cols).orderBy(*location_cols)
    frames = key_window.rowsBetween(
        Window.unboundedPreceding, -1
    ), key_window.rowsBetween(1, Window.unboundedFollowing)
    preceding_bits, following_bits = (
        zero_if_null(bit_or("bits").over(frame)) for frame in frames
    )
    bitmaps = bitmaps.withColumn("elsewhere", preceding_bits.bitwiseOR(following_bits))
    return (
        bitmaps.filter("rows > bit_count(bits) OR (bits & elsewhere) != 0")
        .select(*location_cols)
        .distinct()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a column identifying each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")

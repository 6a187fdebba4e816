"""Distributed ranking, running aggregates and lag operations for groups too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
)

from tapelake.folders import stage
from tapelake.functions import ColumnOrName
from tapelake.functions.numbers import floor_div, zero_if_null
from tapelake.functions.time import MINUTE

# Windows over a symbol's rows are partitioned into blocks of about a million ids, or of five minutes.
ID_BLOCK_BITS = 20
TIME_BLOCK = 5 * MINUTE

_MERGE_GROUPS = 512
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Each task shuffles only its local top rows. These are merged in two stages, so a group's final task receives
    ``n`` rows from each of a fixed number of merge groups, regardless of the number of input tasks. For ``n`` above
    1000, Spark applies the limit before the first shuffle only in a session configured by
    ``session.apply_tuning_defaults``.
    """
    df = df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
    for partition_cols in ([*group_cols, "_merge_group"], group_cols):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        df = df.withColumn("rank", rank).filter(col("rank") <= n)
    return df.drop("_merge_group")


def page(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    offset: int = 0,
    *,
    from_tail: bool = True,
) -> DataFrame:
    """Return up to ``limit`` rows per group after skipping ``offset`` rows.

    Paging starts at the newest row if ``from_tail`` is true, otherwise at the oldest. ``position`` always starts
    at 1 for the oldest row returned.
    """
    if limit < 1 or offset < 0:
        raise ValueError(
            f"A page needs a positive limit and no negative offset, got {limit} and {offset}"
        )
    sort_fn = desc_nulls_first if from_tail else asc_nulls_last
    page_rows = top_n_per_group(
        df, group_cols, [sort_fn(name) for name in order_cols], limit + offset
    ).filter(col("rank") > offset)
    rank = col("rank")
    position = (
        F.max(rank).over(Window.partitionBy(*group_cols)) - rank + 1
        if from_tail
        else rank - offset
    )
    return page_rows.withColumn("position", position.cast("long")).drop("rank")


def newest(
    df: DataFrame,
    order_cols: Sequence[str],
    n: int,
    group_cols: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return the latest ``n`` rows of each group with their ``position``, ignoring rows with a null ``ts``."""
    return page(df.filter(col("ts").isNotNull()), group_cols, order_cols, n)


def with_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position`` per symbol, for input already limited to a few thousand rows per symbol.

    Use ``with_distributed_position`` for larger groups.
    """
    return df.withColumn(
        "position",
        row_number()
        .over(Window.partitionBy("symbol").orderBy(*order_cols))
        .cast("long"),
    )


def with_distributed_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, sorting nulls last.

    Rows are range-partitioned, which distributes a large group over as many tasks as it needs, then numbered within
    each partition and offset by the row counts of the preceding partitions. The numbered rows are staged because
    range boundaries are sampled, and both steps must see the same boundaries.
    """
    sort_cols = [*group_cols, *(asc_nulls_last(name) for name in order_cols)]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = stage(
        sorted_df.withColumn("_row", monotonically_increasing_id()), in_order=True
    )
    indexed_df = indexed_df.withColumn("_part", shiftright("_row", _ROW_BITS))
    partition_stats = indexed_df.groupBy(*group_cols, "_part").agg(
        count("*").alias("rows"), F.min("_row").alias("first_row")
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    ) - col("rows")
    offsets = stage(
        partition_stats.select(
            *group_cols, "_part", (rows_before + 1 - col("first_row")).alias("_shift")
        )
    )
    position = col("_row") + col("_shift")
    return indexed_df.join(offsets, [*group_cols, "_part"]).select(
        *df.columns, position.alias("position")
    )


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add each group's running sum of ``value_col`` as ``output_col``, and its total as ``<output_col>_overall``.

    The running sum includes the current row and its ties in ``order_cols``. ``block`` must be non-decreasing in
    that order. A task only needs to hold one block, or one subtotal for each block of a group.
    """
    return _running_aggregate(
        df,
        group_cols,
        block,
        order_cols,
        value_col,
        output_col,
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add each group's running and overall maximum of ``value_col``. See ``running_sum`` for details."""
    return _running_aggregate(
        df, group_cols, block, order_cols, value_col, output_col, F.max, greatest
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
    agg_fn: Callable[[ColumnOrName], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    blocked_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    block_prefixes = (
        blocked_df.groupBy("_block", *group_cols)
        .agg(agg_fn(value_col).alias("total"))
        .select(
            "_block",
            *group_cols,
            agg_fn("total")
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
            agg_fn("total")
            .over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias(f"{output_col}_overall"),
        )
    )
    running_in_block = agg_fn(value_col).over(
        Window.partitionBy("_block", *group_cols).orderBy(*order_cols)
    )
    return (
        blocked_df.withColumn(output_col, running_in_block)
        .join(block_prefixes, ["_block", *group_cols], "left")
        .select(
            *df.columns,
            combine_fn(col("_carry"), col(output_col)).alias(output_col),
            f"{output_col}_overall",
        )
    )


def pair_consecutive_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return each row's ``value_cols`` with the preceding row's as ``previous_*``, omitting each group's first row.

    ``order_col`` must be unique within a group, and ``block`` must be non-decreasing in that order. Pairs within a
    block use a per-block window; pairs across blocks are built from each block's first and last row.
    """
    blocked_df = df.withColumn("_block", block)
    block_window = Window.partitionBy("_block", *group_cols).orderBy(order_col)
    within_block_pairs = blocked_df.select(
        *group_cols,
        *value_cols,
        *(
            lag(name).over(block_window).alias(f"previous_{name}")
            for name in value_cols
        ),
        row_number().over(block_window).alias("_rank"),
    )
    block_boundaries = blocked_df.groupBy("_block", *group_cols).agg(
        *(min_by(name, order_col).alias(f"_first_{name}") for name in value_cols),
        *(max_by(name, order_col).alias(f"_last_{name}") for name in value_cols),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    cross_block_pairs = block_boundaries.select(
        *group_cols,
        *(col(f"_first_{name}").alias(name) for name in value_cols),
        *(
            lag(f"_last_{name}").over(group_window).alias(f"previous_{name}")
            for name in value_cols
        ),
        row_number().over(group_window).alias("_rank"),
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(col("_rank") > 1)
        .drop("_rank")
    )


def with_overlapping_blocks(
    df: DataFrame, axis: Column, block_width: int, *, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to overlapping blocks along ``axis``, for windows with a bounded lookback and lookahead.

    Adds ``block`` and ``is_home``. Rows near a block boundary are replicated into the adjacent block with ``is_home``
    set to false; filter out those copies after evaluating the window.
    """
    block_ids = sequence(
        floor_div(col("_axis") - ahead, block_width),
        floor_div(col("_axis") + back, block_width),
    )
    exploded_df = df.withColumn("_axis", axis).withColumn("block", explode(block_ids))
    return exploded_df.withColumn(
        "is_home", col("block") == floor_div("_axis", block_width)
    ).drop("_axis")

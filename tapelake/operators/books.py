"""Build order book rows from raw depth snapshots and convert between nested, wide and long formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tapelake.functions.market import mid_price
from tapelake.operators.ticks import TickSizes, bucket_price, explode_ticks
from tapelake.operators.versions import deduplicate_keep_first
from tapelake.schemas import (
    BOOK_BASE_COLUMNS,
    BOOK_LEVELS,
    LEVEL_FIELDS,
    SIDES,
    WIRE_DECIMAL,
    level_columns,
)

# Added to the denominators of imbalance and depth ratio to avoid division by zero when a side has no quantity.
EPSILON = 1e-9

_BOOK_COLUMNS = ("ts", "symbol", "tick_size", "snapshot_id", "best_bid", "best_ask")


def explode_levels(
    books: DataFrame, keep_columns: Sequence[str], level_column: str = "level_no"
) -> DataFrame:
    """Explode ``bids`` and ``asks`` to rows of ``keep_columns``, ``side``, 1-based ``level_column`` and level fields."""
    sides = array(
        *(
            struct(lit(side).alias("side"), col(f"{side}s").alias("levels"))
            for side in SIDES
        )
    )
    levels = books.select(*keep_columns, inline(sides)).select(
        *keep_columns, "side", posexplode("levels").alias("index", "level")
    )
    return levels.select(
        *keep_columns, "side", (col("index") + 1).alias(level_column), "level.*"
    )


def with_spread(books: DataFrame) -> DataFrame:
    """Add ``spread`` and ``spread_pct``, its percentage of the mid price. Both are negative in a crossed book."""
    spread = col("best_ask") - col("best_bid")
    spread_pct = when(mid_price() > 0, spread / mid_price() * 100).otherwise(0.0)
    return books.withColumns({"spread": spread, "spread_pct": spread_pct})


def bucket_levels(
    snapshots: DataFrame, tick_sizes: TickSizes | str, *, exact_ticks: bool = True
) -> DataFrame:
    """Sum each snapshot's quantities per tick size, side and price bucket.

    Asks are floored like bids, so the first ask bucket can be below the best ask, and a bucket price can be 0.
    For large inputs, pass the output of ``depth.usable_with_ticks`` and the column name ``ticks`` as ``tick_sizes``.
    """
    levels = explode_levels(explode_ticks(snapshots, tick_sizes), _BOOK_COLUMNS)
    bucket = bucket_price("price", exact_ticks=exact_ticks).alias("price")
    return levels.groupBy(*_BOOK_COLUMNS, "side", bucket).agg(
        F.sum(col("qty").cast(WIRE_DECIMAL)).alias("qty")
    )


def best_first_window(*key_columns: str) -> WindowSpec:
    """Return a cumulative window over each side of a book: bids by descending price, asks by ascending price."""
    sort_key = when(col("side") == "bid", -col("price")).otherwise(col("price"))
    return (
        Window.partitionBy(*key_columns, "side")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def build_ladders(buckets: DataFrame, levels: int = BOOK_LEVELS) -> DataFrame:
    """Return the top ``levels`` buckets of each side with ``level_no``, cumulative quantity and cumulative notional."""
    if levels < 1:
        raise ValueError(f"A book needs at least one level, got {levels}")
    window = best_first_window("ts", "symbol", "tick_size")
    top_levels = buckets.withColumn("level_no", row_number().over(window)).filter(
        col("level_no") <= levels
    )
    qty = col("qty").cast("double")
    return top_levels.withColumns(
        {
            "qty": qty,
            "cum_qty": F.sum("qty").over(window).cast("double"),
            "cum_usd": F.sum(col("price") * qty).over(window),
        }
    )


def build_books(
    snapshots: DataFrame,
    tick_sizes: TickSizes | str = None,
    levels: int = BOOK_LEVELS,
    *,
    exact_ticks: bool = True,
) -> DataFrame:
    """Build one nested book row per usable snapshot and tick size, including its ``snapshot_id``.

    Imbalance and depth ratio cover only the top ``levels`` buckets, so they vary with tick size. Every step groups
    within a snapshot, so the partitioning from snapshot selection is reused and the levels are never shuffled.
    See ``bucket_levels`` for ``tick_sizes``.
    """

    def collect_levels(side: str) -> Column:
        side_levels = collect_list(
            when(col("side") == side, struct("level_no", *LEVEL_FIELDS))
        )
        return transform(
            sort_array(side_levels), lambda level: level.dropFields("level_no")
        ).alias(f"{side}s")

    ladders = build_ladders(
        bucket_levels(snapshots, tick_sizes, exact_ticks=exact_ticks), levels
    )
    books = with_spread(
        ladders.groupBy(*_BOOK_COLUMNS).agg(*map(collect_levels, SIDES))
    )
    bid_qty, ask_qty = (
        try_element_at(f"{side}s", lit(-1))["cum_qty"] for side in SIDES
    )
    ratios = {
        "imbalance": (bid_qty - ask_qty) / (bid_qty + ask_qty + EPSILON),
        "depth_ratio": bid_qty / (ask_qty + EPSILON),
    }
    return books.withColumns(ratios).select(
        *BOOK_BASE_COLUMNS, "bids", "asks", "snapshot_id"
    )


def level_count(wide_books: DataFrame) -> int:
    """Return the deepest level that has a price column in the wide schema."""
    prefixes = tuple(f"{side}_price_" for side in SIDES)
    return max(
        (
            int(name.rpartition("_")[2])
            for name in wide_books.columns
            if name.startswith(prefixes)
        ),
        default=0,
    )


def nest_levels(wide_books: DataFrame) -> DataFrame:
    """Replace the level columns with ``bids`` and ``asks`` arrays. Missing levels are null-padded to keep positions."""
    existing_columns = set(wide_books.columns)
    levels = max(level_count(wide_books), 1)

    def level_struct_sql(side: str, level_no: int) -> str:
        names = {field: f"{side}_{field}_{level_no}" for field in LEVEL_FIELDS}
        values = (
            f"double({name if name in existing_columns else 'NULL'}) AS {field}"
            for field, name in names.items()
        )
        return f"struct({', '.join(values)})"

    side_exprs = {
        f"{side}s": f"array({', '.join(level_struct_sql(side, n) for n in range(1, levels + 1))})"
        for side in SIDES
    }
    replaced_columns = set(level_columns(levels))
    keep_columns = [name for name in wide_books.columns if name not in replaced_columns]
    return wide_books.select(
        *keep_columns, *(expr(sql).alias(name) for name, sql in side_exprs.items())
    )


def flatten_levels(
    books: DataFrame, levels: int = BOOK_LEVELS, fields: Sequence[str] = LEVEL_FIELDS
) -> DataFrame:
    """Replace ``bids`` and ``asks`` with one column per level and field, null where a book has fewer levels."""
    if levels < 1:
        raise ValueError(f"A book needs at least one level, got {levels}")
    columns = [
        f"get({side}s, {level - 1}).{field} AS {side}_{field}_{level}"
        for level in range(1, levels + 1)
        for side in SIDES
        for field in fields
    ]
    return books.selectExpr("* EXCEPT (bids, asks)", *columns)


def quotes(book_log: DataFrame) -> DataFrame:
    """Return each snapshot's latest write at its smallest tick size, excluding crossed books and non-positive bids."""
    deduplicated = deduplicate_keep_first(
        book_log, ["ts", "symbol"], ["tick_size", desc("write_seq")]
    )
    return deduplicated.filter(
        (col("best_bid") > 0) & (col("best_ask") >= col("best_bid"))
    )

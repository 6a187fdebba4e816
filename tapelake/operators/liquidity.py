"""Spread, depth and liquidity metrics from order books and raw depth snapshots."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    least,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    try_multiply,
    when,
)

from tapelake.functions.market import spread_bps
from tapelake.functions.numbers import zero_if_null
from tapelake.functions.time import HOUR, MINUTE, floor_time, micros
from tapelake.operators.books import best_first_window, explode_levels
from tapelake.operators.ordering import (
    TIME_BLOCK,
    with_overlapping_blocks,
    top_n_per_group,
)
from tapelake.operators.partitioning import spread
from tapelake.operators.quantiles import exact_quantiles, sketched_quantiles
from tapelake.operators.versions import deduplicate_keep_last
from tapelake.schemas import SIDES, WIRE_DECIMAL

SERIES_KEY = ("symbol", "tick_size")
# Comparing a book with 15 levels per side uses about 15 kB of memory.
COMPARED_PER_TASK = 2**14

_QUARTILES = {"p25_bps": 0.25, "p50_bps": 0.5, "p75_bps": 0.75}
_SPREAD_RANK_ERROR = 0.001
_FIXED_POINT_SCALE = 10**8


def liquidity_at(level: int) -> Column:
    """Return a wide book's cumulative bid and ask notional at ``level``, or null if either side has fewer levels."""
    return col(f"bid_cum_usd_{level}") + col(f"ask_cum_usd_{level}")


def get_latest_books(books: DataFrame) -> DataFrame:
    """Return the latest book per symbol and tick size. A write log does not need to be deduplicated first."""
    return deduplicate_keep_last(
        books,
        SERIES_KEY,
        [name for name in ("ts", "write_seq") if name in books.columns],
    )


def depth_series(
    wide_books: DataFrame, near_level: int = 5, far_level: int = 15
) -> DataFrame:
    """Return each book's imbalance, cumulative notional per side at ``near_level``, and liquidity at both levels."""
    return wide_books.select(
        *SERIES_KEY,
        "ts",
        "imbalance",
        *(
            col(f"{side}_cum_usd_{near_level}").alias(f"{side}_depth_{near_level}")
            for side in SIDES
        ),
        *(
            liquidity_at(level).alias(f"liquidity_{level}")
            for level in (near_level, far_level)
        ),
    )


def recent_averages(
    wide_books: DataFrame, num_books: int = 100, level: int = 5
) -> DataFrame:
    """Average the imbalance, spread and liquidity over the latest ``num_books`` books per symbol and tick size."""
    return (
        top_n_per_group(wide_books, SERIES_KEY, [desc("ts")], num_books)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("book_count"),
            avg("imbalance").alias("avg_imbalance"),
            avg("spread").alias("avg_spread"),
            avg(liquidity_at(level)).alias(f"avg_liquidity_{level}"),
        )
    )


def describe_spreads(books: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of the spread in basis points."""
    spreads = _select_spreads_bps(books)
    stats = spreads.groupBy(*SERIES_KEY).agg(
        count("*").alias("book_count"),
        avg("bps").alias("mean_bps"),
        stddev_samp("bps").alias("std_bps"),
        F.min("bps").alias("min_bps"),
        F.max("bps").alias("max_bps"),
    )
    summary = stats.join(
        exact_quantiles(spreads, SERIES_KEY, "bps", _QUARTILES), list(SERIES_KEY)
    )
    return summary.select(
        *SERIES_KEY,
        "book_count",
        "mean_bps",
        "std_bps",
        "min_bps",
        *_QUARTILES,
        "max_bps",
    )


def sketch_spreads(books: DataFrame) -> DataFrame:
    """Approximate the spread's quartiles and 99th percentile in basis points, using one mergeable sketch per series."""
    probabilities = _QUARTILES | {"p99_bps": 0.99}
    return sketched_quantiles(
        _select_spreads_bps(books).groupBy(*SERIES_KEY),
        "bps",
        probabilities,
        "book_count",
        _SPREAD_RANK_ERROR,
    )


def explode_priced_levels(nested_books: DataFrame) -> DataFrame:
    """Explode books into one row per side and level, dropping levels with a null price."""
    return explode_levels(nested_books, ["symbol", "ts", "tick_size"]).filter(
        col("price").isNotNull()
    )


def hourly_depth(nested_books: DataFrame) -> DataFrame:
    """Compute the level count, maximum quantity and mean quantity per hour, side and price bucket.

    The mean is over all of the series' books in the hour, including those with no level at that price.
    """
    hour_key = [*SERIES_KEY, "hour_start"]
    books = nested_books.withColumn("hour_start", floor_time("ts", HOUR))
    level_stats = (
        explode_levels(books, hour_key)
        .filter(col("price").isNotNull() & col("qty").isNotNull())
        .groupBy(*hour_key, "side", "price")
        .agg(
            count("*").alias("level_count"),
            F.max("qty").alias("max_qty"),
            F.sum("qty").alias("total_qty"),
        )
    )
    with_book_counts = level_stats.join(
        books.groupBy(*hour_key).agg(count("*").alias("books")), hour_key
    )
    return with_book_counts.withColumn("avg_qty", col("total_qty") / col("books")).drop(
        "total_qty", "books"
    )


def depth_flow(nested_books: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Compute the quantity added and removed per side since the previous book, if it is at most ``max_gap`` older.

    Levels are matched by price rather than level number, so a level that only shifts position is not a change.
    """
    blocks = with_overlapping_blocks(
        nested_books, micros("ts"), max(TIME_BLOCK, max_gap), back=max_gap
    )
    # Leave tick size out of the partition key: grouping normalizes doubles, which would force another shuffle.
    blocks = spread(
        blocks, ["block", "symbol"], nested_books.count() / COMPARED_PER_TASK
    )
    window = Window.partitionBy("block", *SERIES_KEY).orderBy("ts")
    book_sides = struct("bids", "asks")
    lag_cols = {
        "previous_time": lag("ts").over(window),
        "both": array(lag(book_sides).over(window), book_sides),
    }
    book_pairs = blocks.withColumns(lag_cols).filter(
        col("is_home") & (micros("ts") - micros("previous_time") <= max_gap)
    )

    pair_key = ["block", *SERIES_KEY, "ts", "previous_time"]
    versions = book_pairs.select(
        *pair_key, posexplode("both").alias("is_new", "version")
    )
    levels = explode_levels(
        versions.select(*pair_key, "is_new", "version.*"), [*pair_key, "is_new"]
    )

    def sum_quantity(is_new: int) -> Column:
        return zero_if_null(
            F.sum(
                when((col("is_new") == is_new) & col("price").isNotNull(), col("qty"))
            )
        )

    def sum_changes(side: str, sign: int) -> Column:
        change = sign * col("change")
        return zero_if_null(F.sum(when((col("side") == side) & (change > 0), change)))

    changes = levels.groupBy(*pair_key, "side", "price").agg(
        (sum_quantity(1) - sum_quantity(0)).alias("change")
    )
    signs = {"added": 1, "removed": -1}
    agg_exprs = [
        sum_changes(side, sign).alias(f"{side}_{name}")
        for side in SIDES
        for name, sign in signs.items()
    ]
    return changes.groupBy(*pair_key).agg(*agg_exprs).drop("block")


def cost_to_fill(
    snapshots: DataFrame, order_notional: int | Decimal = 1000
) -> DataFrame:
    """Simulate a market buy and sell of ``order_notional``, in quote currency, against each snapshot's raw levels.

    Notionals are fixed-point integers (smallest price unit times smallest quantity unit), so a side worth exactly
    ``order_notional`` counts as a complete fill. Each level is capped at that amount to prevent overflow in the sums.
    """
    side_key = ["ts", "symbol", "side"]
    decimal_cols = {name: col(name).cast(WIRE_DECIMAL) for name in ("price", "qty")}
    raw_levels = explode_levels(snapshots, ["ts", "symbol"]).withColumns(decimal_cols)
    levels = raw_levels.groupBy(*side_key, "price").agg(F.sum("qty").alias("qty"))
    target_notional = lit(Decimal(int(order_notional * _FIXED_POINT_SCALE**2)))
    price_units, qty_units = (
        (col(name) * _FIXED_POINT_SCALE).cast("decimal(30,0)")
        for name in ("price", "qty")
    )
    with_notional = levels.withColumn(
        "value", least(try_multiply(price_units, qty_units), target_notional)
    )
    notional = col("value")
    with_remaining = with_notional.withColumn(
        "wanted",
        target_notional
        - F.sum(notional).over(best_first_window("ts", "symbol"))
        + notional,
    )

    remaining = col("wanted")
    is_used = (remaining > 0) & (notional > 0)
    fill_notional = least(notional, remaining).cast("double") / float(
        _FIXED_POINT_SCALE**2
    )
    fill_qty = when(notional < remaining, col("qty").cast("double")).otherwise(
        try_divide(fill_notional, "price")
    )
    fills = with_remaining.groupBy(*side_key).agg(
        count_if(is_used).alias("levels_used"),
        zero_if_null(F.sum(when(is_used, fill_qty))).alias("filled_qty"),
        try_divide(
            F.sum(when(is_used, fill_notional)), F.sum(when(is_used, fill_qty))
        ).alias("avg_price"),
        bool_or(is_used & (notional >= remaining)).alias("is_complete"),
    )
    taker_side = when(col("side") == "ask", "buy").otherwise("sell").alias("side")
    return fills.select(
        "symbol",
        "ts",
        taker_side,
        "levels_used",
        "filled_qty",
        "avg_price",
        "is_complete",
    )


def _select_spreads_bps(books: DataFrame) -> DataFrame:
    two_sided_books = books.filter((col("best_bid") > 0) & (col("best_ask") > 0))
    return two_sided_books.select(*SERIES_KEY, spread_bps("spread").alias("bps"))

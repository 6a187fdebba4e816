"""Reconstruct taker orders, which the feed splits into one trade per price level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, shiftright, try_divide, when

from tapelake.operators.ordering import ID_BLOCK_BITS
from tapelake.operators.slicing import with_side_and_notional

_TAKER_ORDER_KEY = ["symbol", "ts", "side"]
_SORT_COLUMNS = ["ts", "side", "first_id"]


def build_taker_orders(trades: DataFrame, block_bits: int = ID_BLOCK_BITS) -> DataFrame:
    """Aggregate valid, deduplicated trades into one order per run of consecutive ids with the same time and taker side.

    Each order has ``first_id``, ``last_id``, ``volume``, ``notional``, ``avg_price``, ``first_price`` and
    ``worst_price``. Runs are detected within id blocks, and only those on a block boundary are merged in a second
    pass, so neither a high-volume symbol nor a very large order ends up in a single task.
    """
    id_cols = (col("agg_trade_id").alias(name) for name in ("first_id", "last_id"))
    price_cols = (
        col("price").alias(name) for name in ("first_price", "highest", "lowest")
    )
    fills = with_side_and_notional(trades).withColumn(
        "block", shiftright("agg_trade_id", block_bits)
    )
    fills = fills.select(
        "block",
        *_TAKER_ORDER_KEY,
        *id_cols,
        col("quantity").alias("volume"),
        "notional",
        *price_cols,
    )
    runs = _merge_adjacent_runs(fills, ["block", "symbol"]).drop("block")

    offset_mask = 2**block_bits - 1
    on_boundary = expr(
        f"first_id & {offset_mask} = 0 OR last_id & {offset_mask} = {offset_mask}"
    )
    orders = runs.filter(~on_boundary).unionByName(
        _merge_adjacent_runs(runs.filter(on_boundary), _TAKER_ORDER_KEY)
    )
    avg_price = try_divide("notional", "volume").alias("avg_price")
    worst_price = (
        when(col("side") == "buy", col("highest"))
        .otherwise(col("lowest"))
        .alias("worst_price")
    )
    identity_cols = "symbol", "first_id", "last_id", "ts", "side"
    return orders.select(
        *identity_cols, "volume", "notional", avg_price, "first_price", worst_price
    )


def _merge_adjacent_runs(runs: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge adjacent runs of an order (gaps and islands): they share the same ``last_id`` minus running id count."""
    running_count = F.sum(col("last_id") - col("first_id") + 1).over(
        Window.partitionBy(partition_cols).orderBy(*_SORT_COLUMNS)
    )
    runs = runs.withColumn("lead", col("last_id") - running_count)
    return runs.groupBy(*dict.fromkeys(partition_cols + _TAKER_ORDER_KEY), "lead").agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.sum("volume").alias("volume"),
        F.sum("notional").alias("notional"),
        min_by("first_price", "first_id").alias("first_price"),
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
    )

"""Validation rules for stored trades and order books."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    when,
)

from tapelake.functions.numbers import is_positive
from tapelake.operators.books import level_count
from tapelake.operators.ticks import TickSizes, with_allowed_ticks
from tapelake.schemas import SIDES


def trade_rules() -> dict[str, Column]:
    """Return the conditions that a valid trade must meet, keyed by rule name."""
    return {
        "id": col("agg_trade_id") > 0,
        "time": col("ts").isNotNull(),
        "symbol": col("symbol") != "",
        "price": is_positive("price"),
        "quantity": is_positive("quantity"),
    }


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades that pass all validation rules."""
    return trades.filter(reduce(and_, trade_rules().values()))


def check_trades(trades: DataFrame) -> DataFrame:
    """Add ``violations``: the comma-separated names of the failed rules."""
    return trades.withColumn("violations", _violations(trade_rules()))


def check_books(wide_books: DataFrame, tick_sizes: TickSizes) -> DataFrame:
    """Add ``violations`` to order book rows. A locked book, a bucket price of 0 and missing deeper levels are valid."""
    levels = range(1, level_count(wide_books) + 1)

    def min_across_levels(field: str, *sides: str) -> Column:
        return expr(
            f"least(double(NULL), {', '.join(f'{side}_{field}_{n}' for side in sides for n in levels)})"
        )

    rules = {
        "tick": array_contains("ticks", col("tick_size")),
        "best_bid": col("best_bid") > 0,
        "best_ask": col("best_ask") > 0,
        "spread": (col("spread") >= 0) & (col("spread_pct") >= 0),
        "levels": min_across_levels("price", "bid").isNotNull()
        & min_across_levels("price", "ask").isNotNull(),
        "level_qty": coalesce(min_across_levels("qty", *SIDES) > 0, lit(True)),
    }
    books_with_ticks = with_allowed_ticks(wide_books, tick_sizes)
    return books_with_ticks.select(
        *wide_books.columns, _violations(rules).alias("violations")
    )


def _violations(rules: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",",
        *(when(~condition.eqNullSafe(True), name) for name, condition in rules.items()),
    )

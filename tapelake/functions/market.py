"""Row-level metrics for trades and order books."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from tapelake.functions import ColumnOrName, as_column

BASIS_POINTS = 10_000


def taker_side() -> Column:
    """Return ``sell`` if the buyer was the maker, otherwise ``buy``."""
    return when(col("is_buyer_maker"), "sell").otherwise("buy")


def taker_sign() -> Column:
    """Return -1 for taker sells, otherwise 1."""
    return when(col("is_buyer_maker"), -1).otherwise(1)


def taker_buy_amount(amount: ColumnOrName) -> Column:
    """Return ``amount`` for taker buys, otherwise 0."""
    return when(col("is_buyer_maker"), 0).otherwise(as_column(amount))


def taker_sell_amount(amount: ColumnOrName) -> Column:
    """Return ``amount`` for taker sells, otherwise 0."""
    return when(col("is_buyer_maker"), as_column(amount)).otherwise(0)


def notional() -> Column:
    """Return the trade's notional value in the quote currency."""
    return col("price") * col("quantity")


def mid_price() -> Column:
    """Return the midpoint of the best bid and best ask."""
    return (col("best_bid") + col("best_ask")) / 2


def spread_bps(spread: ColumnOrName | None = None) -> Column:
    """Return ``spread`` in basis points of the mid price. Defaults to the best bid-ask spread."""
    spread_col = (
        col("best_ask") - col("best_bid") if spread is None else as_column(spread)
    )
    return try_divide(BASIS_POINTS * spread_col, mid_price())

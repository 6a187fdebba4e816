"""Partition layouts for each table type.

A partition holds one symbol's rows, limited to one UTC day in daily tables. Because that can still be large, rows are
further partitioned into ID or time blocks, which limits how much a merge has to scan and rewrite. A daily trade
partition looks like ``date=2025-02-10/symbol_block=BTCUSDT@369``.
"""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    sha2,
    shiftright,
    when,
)
from pyspark.sql.types import DateType, StructType

from tapelake.functions.numbers import floor_div
from tapelake.functions.time import DAY, HOUR, micros, utc_date
from tapelake.functions.timeframes import parse_timeframe
from tapelake.schemas import (
    BOOK_KEY,
    BOOK_ORDER,
    BOOKS,
    CANDLE,
    LONG,
    NESTED_BOOK,
    STRING,
    TRADE,
    TRADE_KEY,
    TRADE_ORDER,
    TRADES,
    struct,
)

# Symbols that don't match could be too long or invalid as file names, or collide on a case-insensitive file system.
# Their partition names use a hash of the symbol instead.
_PLAIN_SYMBOL_PATTERN = "[A-Z0-9_.-]{1,64}"
_DIGEST_MARKER = "~"

# SQL expression that extracts the symbol label from the ``symbol_block`` partition column.
SYMBOL_LABEL_EXPR = "substring_index(symbol_block, '@', 1)"

_ID_BLOCK_BITS = 23
_ID_RUN_BITS = 18
_BOOKS_PER_TASK = 2**15
_PERIODS_PER_BLOCK = 2**15


@dataclass(frozen=True)
class Layout:
    """A table's schema, unique key, sort order within files, partitioning, and whether it maintains an inventory."""

    schema: StructType
    key: tuple[str, ...]
    order: tuple[str, ...]
    block: Callable[[], Column] | None = None
    daily: bool = False
    inventoried: bool = False

    @property
    def folder_schema(self) -> StructType:
        return (
            struct(date=DateType(), symbol_block=STRING)
            if self.daily
            else struct(symbol_block=STRING)
        )

    @property
    def keys_can_change_day(self) -> bool:
        return self.daily and "ts" not in self.key

    @property
    def rows_per_task(self) -> int:
        """Approximate number of rows that fit in 50 MB of sort memory."""
        return _BOOKS_PER_TASK if "bids" in self.schema.names else 2**_ID_RUN_BITS

    def run(self) -> Column:
        """Bucket a symbol's keys into runs: key ranges that one task can sort. A run never spans two blocks."""
        if "agg_trade_id" in self.key:
            return shiftright("agg_trade_id", _ID_RUN_BITS)
        return self.block() if self.block else lit(0)

    def folder_values(self) -> dict[str, Column]:
        """Return the expression for each partition column."""
        symbol = col("symbol")
        digest = concat(lit(_DIGEST_MARKER), sha2(symbol, 256))
        label = when(symbol.rlike(rf"\A{_PLAIN_SYMBOL_PATTERN}\z"), symbol).otherwise(
            digest
        )
        symbol_block = concat_ws("@", label, self.block() if self.block else lit(0))
        return (
            {"date": utc_date("ts"), "symbol_block": symbol_block}
            if self.daily
            else {"symbol_block": symbol_block}
        )


def folder_label(symbol: str) -> str:
    """Return the label used for a symbol in partition names, consistent with ``Layout.folder_values``."""
    return (
        symbol
        if re.fullmatch(_PLAIN_SYMBOL_PATTERN, symbol)
        else _DIGEST_MARKER + hashlib.sha256(symbol.encode()).hexdigest()
    )


def id_blocks(column: str) -> Callable[[], Column]:
    """Define blocks of about eight million consecutive IDs. Negative IDs are invalid and map to the first block."""
    return lambda: shiftright(greatest(column, lit(0)), _ID_BLOCK_BITS)


def time_blocks(width_micros: int, column: str = "ts") -> Callable[[], Column]:
    """Define time blocks of ``width_micros`` microseconds."""
    return lambda: floor_div(micros(column), width_micros)


def period_blocks(period_micros: int, column: str = "ts") -> Callable[[], Column]:
    """Define time blocks for a table with at most one row per symbol and period."""
    return time_blocks(min(period_micros, DAY) * _PERIODS_PER_BLOCK, column)


# Lineage columns record each row's source: a write log, an archived file, or a response. Unused ones are null.
# ``stored_at``, in epoch microseconds, orders the writes to a table regardless of source.
STORED_TRADE = struct(
    TRADE,
    write_seq=LONG,
    file_name=STRING,
    page_id=LONG,
    page_position=LONG,
    stored_at=LONG,
)
STORED_BOOK = struct(
    NESTED_BOOK, write_seq=LONG, file_name=STRING, snapshot_id=LONG, stored_at=LONG
)

DAILY = {
    TRADES: Layout(
        STORED_TRADE,
        TRADE_KEY,
        TRADE_ORDER,
        id_blocks("agg_trade_id"),
        daily=True,
        inventoried=True,
    ),
    BOOKS: Layout(
        STORED_BOOK,
        BOOK_KEY,
        BOOK_ORDER,
        time_blocks(HOUR),
        daily=True,
        inventoried=True,
    ),
}
BY_SYMBOL = {
    TRADES: Layout(
        STORED_TRADE,
        TRADE_KEY,
        TRADE_ORDER,
        id_blocks("agg_trade_id"),
        inventoried=True,
    ),
    BOOKS: Layout(
        STORED_BOOK, BOOK_KEY, BOOK_ORDER, time_blocks(7 * DAY), inventoried=True
    ),
}
HOT = {
    TRADES: Layout(STORED_TRADE, TRADE_KEY, TRADE_ORDER),
    BOOKS: Layout(STORED_BOOK, BOOK_KEY, BOOK_ORDER),
}

ID_GAPS = Layout(
    struct(symbol=STRING, gap_start=LONG, gap_end=LONG, missing_ids=LONG),
    key=("gap_start", "symbol"),
    order=("gap_start",),
    block=id_blocks("gap_start"),
)
PAGE_REQUESTS = Layout(
    struct(symbol=STRING, position=LONG, from_id=LONG, last_id=LONG, wanted_ids=LONG),
    key=("from_id", "symbol"),
    order=("from_id",),
    block=id_blocks("position"),
)


def candle_layout(timeframe: str) -> Layout:
    """Return the candle table layout for a timeframe."""
    return Layout(
        CANDLE,
        ("ts", "symbol"),
        ("ts",),
        period_blocks(parse_timeframe(timeframe).width),
    )

"""Schemas, keys and sort orders for all market data. All timestamps are UTC, stored without a time zone."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADES = "trades"
BOOKS = "orderbook"
DATA_TYPES = (TRADES, BOOKS)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()
# Wide enough for any price or quantity that the exchange can send.
WIRE_DECIMAL = DecimalType(20, 8)


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating ``base_schemas`` and appending ``fields`` as nullable columns."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


TRADE = struct(
    agg_trade_id=LONG,
    ts=TIME,
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    first_trade_id=LONG,
    last_trade_id=LONG,
    is_buyer_maker=BOOLEAN,
    is_best_match=BOOLEAN,
)
TRADE_COLUMNS = tuple(TRADE.names)

# Keys start with their most selective column, since Spark sorts fastest on the first one.
TRADE_KEY = ("agg_trade_id", "symbol")
BOOK_KEY = ("ts", "symbol", "tick_size")
KEYS = {TRADES: TRADE_KEY, BOOKS: BOOK_KEY}

# Sort order within a symbol, oldest first.
TRADE_ORDER = ("ts", "agg_trade_id")
BOOK_ORDER = ("ts", "tick_size")
ORDERS = {TRADES: TRADE_ORDER, BOOKS: BOOK_ORDER}

SIDES = ("bid", "ask")
BOOK_LEVELS = 15
LEVEL = struct(price=DOUBLE, qty=DOUBLE, cum_qty=DOUBLE, cum_usd=DOUBLE)
LEVEL_FIELDS = tuple(LEVEL.names)
PLAIN_LEVEL_FIELDS = ("price", "qty")


def level_columns(
    levels: int = BOOK_LEVELS, fields: Sequence[str] = LEVEL_FIELDS
) -> list[str]:
    """Return the level column names of a wide-format order book, ordered by level, with bid fields before ask fields."""
    return [
        f"{side}_{field}_{level}"
        for level in range(1, levels + 1)
        for side in SIDES
        for field in fields
    ]


BOOK_BASE = struct(
    ts=TIME,
    symbol=STRING,
    tick_size=DOUBLE,
    best_bid=DOUBLE,
    best_ask=DOUBLE,
    spread=DOUBLE,
    spread_pct=DOUBLE,
    imbalance=DOUBLE,
    depth_ratio=DOUBLE,
)
BOOK_BASE_COLUMNS = tuple(BOOK_BASE.names)

# Order books are wide for interchange (one column per level and field) and nested for storage (one array per side).
WIDE_BOOK = struct(BOOK_BASE, **dict.fromkeys(level_columns(), DOUBLE))
NESTED_BOOK = struct(BOOK_BASE, bids=ArrayType(LEVEL), asks=ArrayType(LEVEL))

OHLCV = ("open", "high", "low", "close", "volume")
CANDLE = struct(symbol=STRING, ts=TIME, **dict.fromkeys(OHLCV, DOUBLE))

# Write logs retain every write; the row with the highest write_seq per key is the current version.
TRADE_LOG = struct(struct(write_seq=LONG), TRADE)
BOOK_LOG = struct(struct(write_seq=LONG), WIDE_BOOK)

# Raw responses in the landing zone, with IDs assigned in arrival order.
TRADE_PAGE = struct(
    page_id=LONG,
    symbol=STRING,
    fetched_at=TIME,
    from_id=LONG,
    http_status=INT,
    payload=STRING,
)
DEPTH_SNAPSHOT = struct(
    snapshot_id=LONG, symbol=STRING, ts=TIME, http_status=INT, payload=STRING
)
API_RESPONSE = struct(response_id=LONG, endpoint=STRING, http_status=INT, body=STRING)

# Rejection reasons for invalid responses.
FAILED = "failed"
MALFORMED = "malformed"

ARCHIVE_TRADE = struct(
    StructType([field for field in TRADE if field.name != "ts"]),
    ts_ns=LONG,
    row_seq=LONG,
    file_name=STRING,
)
TICK_CONFIG = struct(symbol=STRING, tick_sizes=ArrayType(DOUBLE))
BACKFILL_REQUEST = struct(
    request_id=LONG, symbol=STRING, start_time=TIME, end_time=TIME, max_trades=INT
)
READ_REQUEST = struct(
    request_id=LONG,
    endpoint=STRING,
    symbol=STRING,
    start_time=TIME,
    end_time=TIME,
    row_limit=INT,
    row_offset=INT,
    from_tail=BOOLEAN,
    tick_size=DOUBLE,
    timeframe=STRING,
)

"""Builders for small test inputs. All market data here is synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tapelake import schemas

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
DAY = "2025-03-09"


def at(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp, or a time of day on ``DAY``. Non-string values are returned unchanged."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"{DAY} {value}")


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(schema: StructType | str, rows: Iterable[dict | tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, row_dicts), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def trade(
    trade_id: int, ts="10:00", price=100.0, quantity=1.0, symbol="AAA", **others
) -> dict:
    return {
        "write_seq": trade_id,
        "agg_trade_id": trade_id,
        "ts": at(ts),
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "first_trade_id": trade_id,
        "last_trade_id": trade_id,
        "is_buyer_maker": False,
        "is_best_match": True,
    } | others


def make_trade_log(*trades: dict) -> DataFrame:
    return make_df(schemas.TRADE_LOG, trades)


def to_compact_json(value) -> str:
    return json.dumps(value, separators=(",", ":"))


def record(row: dict) -> dict:
    """Convert a trade row to the exchange's API format."""
    return {
        "a": row["agg_trade_id"],
        "p": f"{row['price']:.8f}",
        "q": f"{row['quantity']:.8f}",
        "f": row["first_trade_id"],
        "l": row["last_trade_id"],
        "T": (row["ts"].replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC))
        // timedelta(milliseconds=1),
        "m": row["is_buyer_maker"],
        "M": row["is_best_match"],
    }


def page(page_id: int, *trades: dict, symbol="AAA", **others) -> dict:
    return {
        "page_id": page_id,
        "symbol": symbol,
        "fetched_at": at("2025-04-01"),
        "from_id": trades[0]["agg_trade_id"] if trades else None,
        "http_status": 200,
        "payload": to_compact_json([record(row) for row in trades]),
    } | others


def pages(*rows: dict) -> DataFrame:
    return make_df(schemas.TRADE_PAGE, rows)


def make_snapshot(
    snapshot_id: int,
    ts="10:00",
    bids=((99, 1),),
    asks=((101, 1),),
    symbol="AAA",
    **others,
) -> dict:
    bids, asks = (
        [list(map(str, level)) for level in levels] for levels in (bids, asks)
    )
    payload = to_compact_json({"lastUpdateId": 1, "bids": bids, "asks": asks})
    return {
        "snapshot_id": snapshot_id,
        "symbol": symbol,
        "ts": at(ts),
        "http_status": 200,
        "payload": payload,
    } | others


def snapshots(*rows: dict) -> DataFrame:
    return make_df(schemas.DEPTH_SNAPSHOT, rows)


def make_book(
    write_seq: int,
    ts="10:00",
    tick_size=1.0,
    bids=((99, 1),),
    asks=((101, 1),),
    symbol="AAA",
    **others,
) -> dict:
    row = {
        "write_seq": write_seq,
        "ts": at(ts),
        "symbol": symbol,
        "tick_size": tick_size,
    }
    row |= {
        "best_bid": 99.0,
        "best_ask": 101.0,
        "spread": 2.0,
        "spread_pct": 2.0,
        "imbalance": 0.0,
        "depth_ratio": 1.0,
    }
    for side, levels in (("bid", bids), ("ask", asks)):
        cum_qty = cum_notional = 0.0
        for level, (price, qty) in enumerate(levels, 1):
            cum_qty = cum_qty + (qty or 0)
            cum_notional = cum_notional + (price or 0) * (qty or 0)
            fields = zip(
                schemas.LEVEL_FIELDS, (price, qty, cum_qty, cum_notional), strict=True
            )
            row |= {f"{side}_{field}_{level}": value for field, value in fields}
    return row | others


def make_book_log(*books: dict) -> DataFrame:
    return make_df(schemas.BOOK_LOG, books)


UPLOAD_SCHEMA = schemas.struct(
    upload_seq=schemas.LONG,
    **dict.fromkeys([*schemas.TRADE_COLUMNS, "note"], schemas.STRING),
)


def make_upload(upload_seq: int, row: dict, **overrides) -> dict:
    return (
        {"upload_seq": upload_seq}
        | {name: str(row[name]) for name in schemas.TRADE_COLUMNS}
        | overrides
    )

"""A small synthetic dataset of edge cases that the schemas allow.

It includes symbols that need escaping, ids that cross block boundaries, duplicate timestamps, timestamps exactly on
every boundary, and deliberately malformed payloads.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from tapelake.sources.dataset import SCHEMAS
from tests.builders import (
    UPLOAD_SCHEMA,
    make_arrow_table,
    at,
    make_book,
    page,
    make_snapshot,
    trade,
    make_upload,
)

# Maps each symbol to (first trade id, trade count).
SYMBOLS = {
    "AAA": (2**23 - 300, 700),
    "aaa": (2**23 - 300, 250),
    " A/B=C%'*@1": (-3, 250),
    "日本": (2**61, 250),
    "__HIVE_DEFAULT_PARTITION__": (2**16 - 20, 40),
    "": (1, 30),
    "007": (5, 2),
}
UNSTORED_SYMBOL = "NEW"
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2025-01-31",
        "2025-02-10",
        "2025-02-17",
        "2025-02-20",
        "2025-03-01 11:00",
    )
]

MALFORMED_PAGES = [
    None,
    "",
    "{}",
    "[",
    "[] x",
    "[null]",
    '[{"a":1}]',
    '{"code":-1,"msg":"made-up error"}',
]
MALFORMED_DEPTH_PAYLOADS = [
    None,
    "",
    "[]",
    '{"bids":[]}',
    '{"bids":[["1"]],"asks":[]}',
    '{"bids":[[1,2]],"asks":[["1","2"]]}',
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, 0.0, -1.0, 1e6]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "1e999",
    "7.5",
    "１２",
    "yes",
    "2025-02-30 00:00:00",
    "\t1",
    "9" * 20,
    " 1 ",
    "+1",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS.get(name, UPLOAD_SCHEMA), rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trades_by_symbol = {
        symbol: _generate_trades(rng, symbol, *spec)
        for symbol, spec in (SYMBOLS | {UNSTORED_SYMBOL: (1, 60)}).items()
    }
    stored = [
        row
        for symbol in SYMBOLS
        for row in trades_by_symbol[symbol][: len(trades_by_symbol[symbol]) * 4 // 5]
        if rng.random() < 0.9
    ]
    trades = _add_sequence_numbers(
        "write_seq",
        stored + [_revise_trade(rng, row, True) for row in rng.choices(stored, k=150)],
    )
    books = _generate_books(rng)
    replicated = [
        row
        for row in trades
        if row["symbol"] != "aaa"
        and rng.random() < 0.6
        and row["write_seq"] % 700 < 450
    ]
    return {
        "trades": trades,
        "order_books": books,
        "replica_trades": _add_sequence_numbers(
            "write_seq",
            [
                *replicated,
                *(_revise_trade(rng, row, True) for row in replicated[::15]),
                trade(1, None, symbol="aaa"),
            ],
        ),
        "replica_books": [
            row
            for row in books
            if row["ts"] <= BASE_TIMESTAMPS[2] and rng.random() < 0.7
        ],
        "trade_pages": _generate_pages(rng, trades_by_symbol),
        "depth_snapshots": _generate_snapshots(rng),
        "tick_config": [
            {
                "symbol": "AAA",
                "tick_sizes": [0.1, None, 0.30000000000000004, 0.1, 1000.0],
            },
            {"symbol": "aaa", "tick_sizes": [math.nan, math.inf, -1.0, 1e-10]},
            {"symbol": "", "tick_sizes": None},
        ],
        "backfill_requests": _add_sequence_numbers(
            "request_id", [_generate_backfill_request(rng) for _ in range(120)]
        ),
        "read_requests": _add_sequence_numbers(
            "request_id", [_generate_read_request(rng) for _ in range(300)]
        ),
        "trade_uploads": [
            _generate_upload(rng, upload_seq, row)
            for upload_seq, row in enumerate(
                rng.choices(trades_by_symbol["AAA"], k=200)
            )
        ],
        "archive_trades": _add_sequence_numbers(
            "row_seq",
            [
                _generate_archive_row(rng, row)
                for row in rng.choices(trades[::9], k=150)
            ],
        ),
        "api_responses": _responses(),
    }


def _add_sequence_numbers(column: str, rows: list[dict]) -> list[dict]:
    return [row | {column: seq} for seq, row in enumerate(rows)]


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return BASE_TIMESTAMPS[3] + timedelta(minutes=10 * rng.randint(-144, 220))
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=15 * rng.randint(-8, 8), milliseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _generate_trades(
    rng: random.Random, symbol: str, first_id: int, num_trades: int
) -> list[dict]:
    """Generate ground-truth trades. All prices follow the same sine wave so that some symbols are correlated."""
    rows = []
    for trade_id, ts in zip(
        count(first_id), sorted(_random_timestamp(rng) for _ in range(num_trades))
    ):
        price = round(
            10
            + math.sin((ts - BASE_TIMESTAMPS[0]) // timedelta(hours=4))
            + rng.random(),
            1,
        )
        quantity = rng.choice([1e-8, 0.5, 3, 1e7])
        rows.append(
            trade(
                trade_id, ts, price, quantity, symbol, is_buyer_maker=rng.random() < 0.5
            )
        )
    return rows


def _revise_trade(rng: random.Random, row: dict, allow_invalid: bool) -> dict:
    changes = [
        {},
        {"ts": _random_timestamp(rng)},
        {"price": 99.5},
        {"quantity": 0.0},
        {"first_trade_id": 2**62},
    ]
    if allow_invalid:
        changes += [
            {"ts": None},
            {"price": rng.choice(EDGE_CASE_NUMBERS)},
            {"quantity": rng.choice(EDGE_CASE_NUMBERS)},
        ]
    return row | rng.choice(changes)


def _generate_pages(
    rng: random.Random, trades_by_symbol: dict[str, list[dict]]
) -> list[dict]:
    rows = [page(0, payload=payload) for payload in MALFORMED_PAGES]
    rows += [
        page(0, symbol="IDLE"),
        page(0, trade(1), http_status=None),
        page(0, trade(2**40, BASE_TIMESTAMPS[-1])),
    ]
    for symbol, trades in trades_by_symbol.items():
        for start in range(0, len(trades), 7):
            page_trades = trades[start : start + rng.choice([3, *[9, 20] * 6])]
            records = [
                _revise_trade(rng, row, False) if rng.random() < 0.1 else row
                for row in page_trades
            ]
            fetched_at = page_trades[-1]["ts"] + timedelta(seconds=rng.uniform(-1, 90))
            rows.append(
                page(0, *records, symbol=symbol, fetched_at=fetched_at)
                | ({} if start else {"from_id": None})
            )
    rng.shuffle(rows)
    rows = _add_sequence_numbers("page_id", rows)
    return rows + rng.sample(rows, 20)


def _generate_book_levels(
    rng: random.Random, direction: int, edge_values: list
) -> list[tuple]:
    prices = sorted(
        (
            round(10 + direction * rng.uniform(-0.1, 3), 1)
            for _ in range(rng.choice([0, 1, 6, 15, 15]))
        )
    )
    levels = [(price, rng.choice([0.1, 2, 25, 100])) for price in prices[::direction]]
    return [
        tuple(
            rng.choice(edge_values) if rng.random() < 0.05 else value for value in level
        )
        for level in levels
    ]


def _generate_books(rng: random.Random) -> list[dict]:
    rows = []
    for write_seq in range(400):
        bid, ask = (
            10 + side * rng.choice([0, 0.1, 0.1, 0.2, 0.3, 0.5, -0.2, 11])
            for side in (-1, 1)
        )
        book_sides = _generate_book_levels(rng, -1, [None, 0]), _generate_book_levels(
            rng, 1, [None, 0]
        )
        metrics = {
            "best_bid": bid,
            "best_ask": ask,
            "spread": ask - bid,
            "imbalance": rng.uniform(-1, 1),
        }
        symbol = rng.choice(["AAA", "AAA", "AAA", "日本", ""])
        rows.append(
            make_book(
                write_seq,
                _random_timestamp(rng),
                rng.choice([0.1, 0.3, 1.0]),
                *book_sides,
                symbol,
                **metrics,
            )
        )
    return rows


def _generate_snapshots(rng: random.Random) -> list[dict]:
    edge_values = [0, "999999999999.99999999", "0.00000001"]
    rows = [
        make_snapshot(0, payload=payload) for payload in MALFORMED_DEPTH_PAYLOADS
    ] + [make_snapshot(0, http_status=429)]
    for _ in range(150):
        bids, asks = (
            _generate_book_levels(rng, side, edge_values)
            + _generate_book_levels(rng, side, edge_values)
            for side in (-1, 1)
        )
        rows.append(
            make_snapshot(
                0,
                _random_timestamp(rng),
                bids,
                asks,
                rng.choice(["AAA", "AAA", "aaa", "日本", ""]),
            )
        )
    rows = _add_sequence_numbers("snapshot_id", rows)
    return rows + rng.sample(rows, 10)


def _generate_backfill_request(rng: random.Random) -> dict:
    return {
        "symbol": rng.choice([*SYMBOLS, "AAA", UNSTORED_SYMBOL, "UNKNOWN"]),
        "start_time": _random_timestamp(rng),
        "end_time": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        "max_trades": rng.choice([None, 0, -1, 1, 30, 2**31 - 1]),
    }


def _generate_read_request(rng: random.Random) -> dict:
    start = _random_timestamp(rng)
    return {
        "endpoint": rng.choice(["trades", "orderbook", "ohlcv"]),
        "symbol": rng.choice([*SYMBOLS, "AAA", "AAA", "AAA", "UNKNOWN"]),
        "start_time": rng.choice([None, start, start + timedelta(microseconds=1)]),
        "end_time": rng.choice(
            [None, start, start + timedelta(seconds=45), _random_timestamp(rng)]
        ),
        "row_limit": rng.choice([None, None, 0, 1, 7, 300, 10_001, 100_001]),
        "row_offset": rng.choice([None, None, None, -1, 3, 260, 2**31 - 1]),
        "from_tail": rng.choice([None, True, False]),
        "tick_size": rng.choice([None, None, 0.1, 0.2]),
        "timeframe": rng.choice([None, "1min", "5min", "15min", "4h", "1D", "2h"]),
    }


def _generate_upload(rng: random.Random, upload_seq: int, row: dict) -> dict:
    field = rng.choice(UPLOAD_SCHEMA.names[1:])
    return make_upload(
        upload_seq,
        _revise_trade(rng, row, False),
        **({field: rng.choice(EDGE_CASE_STRINGS)} if upload_seq % 2 else {}),
    )


def _generate_archive_row(rng: random.Random, row: dict) -> dict:
    suffix = rng.choice(
        [
            ".parquet",
            "_20250101.parquet",
            "_hot.parquet",
            "_2025.parquet",
            ".parquet.tmp",
            "X.parquet",
        ]
    )
    ts_ns = rng.choice([None, -1, 1737763199999999999, 1737763200000000001])
    return row | {
        "file_name": row["symbol"] + suffix,
        "ts_ns": ts_ns,
        "is_best_match": rng.choice([None, True]),
    }


def _responses() -> list[dict]:
    data = [
        {
            "timestamp": "2025-01-25 10:00:00.123456789",
            "agg_trade_id": 2**60,
            "price": 0,
            "is_buyer_maker": True,
        },
        {
            "timestamp": "never",
            "price": "n/a",
            "quantity": None,
            "open": 1e-7,
            "bid_cum_usd_5": 2.5,
        },
        {},
    ]
    bodies = [
        {"symbol": " a", "data_type": "trades", "data": data},
        {"symbol": "A", "data": []},
    ]
    bodies += [
        {"symbol": 7, "data": data},
        {"symbol": "A", "data": [{}, 1]},
        {"symbol": "A", "data": [None]},
        [],
    ]
    payloads = [*map(json.dumps, bodies), None, '{"symbol":"A","data":[{}']
    rows = [
        {"endpoint": endpoint, "http_status": 200, "body": payload}
        for endpoint in ("hot", "ohlcv")
        for payload in payloads
    ]
    rows = _add_sequence_numbers("response_id", [*rows, rows[0] | {"http_status": 500}])
    return rows + rows[:1]

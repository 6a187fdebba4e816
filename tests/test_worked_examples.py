"""Tests that run plans on small synthetic inputs and compare with hand-calculated results."""

import math
from datetime import date

import pytest

from tapelake.plans import books, candles, quality, reads, trades
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import DAY, at, make_book, page, trade, values

DATE = date.fromisoformat(DAY)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, *columns, **tables):
        return values(
            plan(
                spark,
                write_tables(
                    tmp_path, dict.fromkeys(generate_edge_case_tables(), []) | tables
                ),
            ),
            *columns
        )

    return run_plan


def make_request(request_id, endpoint, start=None, end=None, **others):
    time_range = {"start_time": at(start), "end_time": at(end)}
    return (
        {"request_id": request_id, "endpoint": endpoint, "symbol": "AAA"}
        | time_range
        | others
    )


def test_execution_quality(run):
    quotes = [
        make_book(1, "10:00"),
        make_book(2, "10:00:40", best_bid=101.0, best_ask=103.0),
    ]
    # A buy 1% above the mid of 100, with a later mid of 102; a sell of 3 units 0.5% below 100, with no later mid.
    trade_log = [
        trade(1, "10:00:10", 101),
        trade(2, "10:00:11", 99.5, 3, is_buyer_maker=True),
        trade(3, "10:01:41"),
    ]
    expected = (
        "AAA",
        DATE,
        2,
        pytest.approx((200 + 3 * 100) / 4),
        1,
        pytest.approx(200),
    )
    assert run(trades.execution_quality, trades=trade_log, order_books=quotes) == [
        expected
    ]


def test_replica_drift(run):
    source = [
        trade(1, "09:00"),
        trade(2, price=math.nan),
        trade(3, "10:30"),
        trade(4, "11:00"),
        trade(5, "12:00"),
    ]
    replica = [trade(2, price=math.nan), trade(4, "11:00", 7), trade(9, "10:45")]
    actual = run(
        quality.replica_drift,
        "agg_trade_id",
        "problem",
        trades=source,
        replica_trades=replica,
    )
    assert actual == [(3, "missing"), (4, "different"), (9, "extra")]


def test_collection_health(run):
    polls = [
        page(1, trade(1, "10:00"), trade(2, "10:10:30")),
        page(2),
        page(3, http_status=None),
        page(4, payload="["),
    ]
    polls = [poll | {"fetched_at": at("10:10")} for poll in polls]
    actual = run(quality.collection_health, trade_pages=polls + polls[:1])
    assert actual == [("AAA", at("10:00"), 4, 1, 1, 1, 2, -30, 600)]


def test_trade_sequence_audit(run):
    trade_log = [
        trade(1),
        trade(2, "09:59"),
        trade(3, None, first_trade_id=2),
        trade(5, "08:00", last_trade_id=4),
        trade(0),
    ]
    expected = [
        ("AAA", 2, False, False, True),
        ("AAA", 3, False, True, False),
        ("AAA", 5, True, False, False),
    ]
    assert run(quality.trade_sequence_audit, trades=trade_log) == expected


def test_depth_heatmap(run):
    book_log = [
        make_book(1, bids=[(99, 1), (98, 4)], asks=[]),
        make_book(2, "10:30", bids=[(98, 2), (97, None)], asks=[(101, 5)]),
    ]
    actual = run(
        books.depth_heatmap,
        "side",
        "price",
        "level_count",
        "max_qty",
        "avg_qty",
        order_books=book_log,
    )
    assert actual == [
        ("ask", 101, 1, 5, 2.5),
        ("bid", 98, 2, 4, 3),
        ("bid", 99, 1, 1, 0.5),
    ]


def test_realized_volatility(run):
    prices = {
        "10:00": 7,
        "10:04": 1,
        "10:05": math.exp(0.3),
        "23:59": math.exp(-0.1),
        "2025-03-10": 50,
    }
    trade_log = [
        trade(trade_id, *point) for trade_id, point in enumerate(prices.items(), 1)
    ]
    actual = run(
        candles.realized_volatility, "return_count", "volatility", trades=trade_log
    )
    assert actual == [(0, None), (2, pytest.approx(0.5))]


def test_get_trades_pagination(run):
    timestamps = [
        "09:58",
        "10:00:10",
        "10:00:20",
        "10:00:20",
        "10:00:30",
        "10:03",
        "2025-03-11",
        None,
    ]
    requests = [
        make_request(1, "trades", row_limit=2, row_offset=1),
        make_request(
            2, "trades", "10:00:20", row_limit=2, row_offset=1, from_tail=False
        ),
        make_request(3, "trades", "10:00:05", "10:00:20", row_offset=1),
        make_request(4, "trades", "10:00:40", "10:02"),
        make_request(5, "trades", "10:03", "09:00"),
    ]
    trade_log = [trade(trade_id, ts) for trade_id, ts in enumerate(timestamps, 1)]
    actual = run(
        reads.get_trades,
        "request_id",
        "position",
        "agg_trade_id",
        trades=trade_log,
        read_requests=requests,
    )
    assert actual == [(1, 1, 5), (1, 2, 6), (2, 1, 4), (2, 2, 5), (3, 1, 2), (3, 2, 3)]


def test_get_orderbook_pagination(run):
    book_log = [make_book(1), make_book(2, tick_size=5.0), make_book(3, "11:00")]
    requests = [
        make_request(1, "orderbook", row_limit=2),
        make_request(2, "orderbook", tick_size=1.0, row_offset=1),
    ]
    actual = run(
        reads.get_orderbook,
        "request_id",
        "position",
        "ts",
        "tick_size",
        order_books=book_log,
        read_requests=requests,
    )
    assert actual == [
        (1, 1, at("10:00"), 5),
        (1, 2, at("11:00"), 1),
        (2, 1, at("10:00"), 1),
    ]


def test_get_ohlcv(run):
    trade_log = [trade(1, "08:00", 1), trade(2, "10:10", 2), trade(3, "10:20", 3, 2)]
    trade_log += [trade(4, "12:00", 4), trade(5, "12:01", 5)]
    requests = [make_request(1, "ohlcv", end="12:00", row_limit=3)]
    actual = run(
        reads.get_ohlcv,
        "ts",
        "open",
        "close",
        "volume",
        trades=trade_log,
        read_requests=requests,
    )
    assert actual == [
        (at("10:00"), 2, 3, 3),
        (at("11:00"), None, None, 0),
        (at("12:00"), 4, 4, 1),
    ]

import json
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest

from tapelake import Dataset
from tapelake.operators.books import build_books, nest_levels, flatten_levels
from tapelake.operators.liquidity import cost_to_fill, depth_flow
from tapelake.operators.ticks import explode_ticks
from tapelake.plans import books as book_plans
from tapelake.schemas import BOOK_LOG, LEVEL_FIELDS, WIDE_BOOK
from tapelake.sources.depth import decode_snapshots, usable_snapshots
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    at,
    make_book,
    make_book_log,
    make_df,
    make_snapshot,
    snapshots,
    values,
)
from tests.comparison import assert_same_rows


def usable(**sides):
    return usable_snapshots(decode_snapshots(snapshots(make_snapshot(1, **sides))))


def test_builds_book_truncated_to_two_levels():
    depth_df = usable(
        bids=[(104, 1), (101, 2), (99, 3), (85, 4)],
        asks=[(106, 1), (111, 2), (119, 1), (125, 5)],
    )
    fine, coarse = (
        build_books(depth_df, {"AAA": [10, 100]}, levels=2)
        .orderBy("tick_size")
        .collect()
    )

    assert (fine.best_bid, fine.best_ask, fine.spread, fine.spread_pct) == (
        104,
        106,
        2,
        pytest.approx(1.904762),
    )
    assert (fine.bids, fine.asks) == (
        [(100, 3, 3, 300), (90, 3, 6, 570)],
        [(100, 1, 1, 100), (110, 3, 4, 430)],
    )
    assert (coarse.bids, coarse.asks) == (
        [(100, 3, 3, 300), (0, 7, 10, 300)],
        [(100, 9, 9, 900)],
    )
    assert (fine.imbalance, fine.depth_ratio, coarse.imbalance) == pytest.approx(
        (0.2, 1.5, 1 / 19)
    )


@pytest.mark.parametrize(
    ("exact_ticks", "expected"), [(True, [1.0, 0.3]), (False, [0.9, 0.2])]
)
def test_buckets_prices_by_fractional_tick_size(exact_ticks, expected):
    books_df = build_books(
        usable(bids=[("1.0", 1), ("0.3", 1)]), {"AAA": [0.1]}, exact_ticks=exact_ticks
    )
    assert values(books_df, "bids.price") == [expected]


def test_custom_tick_sizes_replace_all_defaults():
    symbols_df = make_df("symbol string", [("ETHUSDT",), ("AAA",)])
    assert values(explode_ticks(symbols_df, None), "symbol", "tick_size") == [
        ("AAA", 1),
        ("ETHUSDT", 1),
        ("ETHUSDT", 10),
    ]
    assert values(
        explode_ticks(symbols_df, {"AAA": [5, 5, 0]}), "symbol", "tick_size"
    ) == [("AAA", 5), ("ETHUSDT", 1)]


def brute_force_book(snapshot: dict, tick: Decimal) -> dict:
    payload = json.loads(snapshot["payload"])
    bid, ask = (float(payload[side][0][0]) for side in ("bids", "asks"))
    row = {
        "ts": snapshot["ts"],
        "symbol": snapshot["symbol"],
        "tick_size": float(tick),
        "best_bid": bid,
        "best_ask": ask,
    }
    totals = []
    for side in ("bid", "ask"):
        buckets = Counter()
        for price, qty in payload[f"{side}s"]:
            buckets.update({Decimal(price) - Decimal(price) % tick: Decimal(qty)})
        prices = sorted(buckets, reverse=side == "bid")[:15]
        sizes = [buckets[price] for price in prices]
        columns = (
            prices,
            sizes,
            accumulate(sizes),
            accumulate(price * buckets[price] for price in prices),
        )
        for field, column in zip(LEVEL_FIELDS, columns, strict=True):
            row |= {
                f"{side}_{field}_{level}": float(value)
                for level, value in enumerate(column, 1)
            }
        totals.append(float(sum(sizes)))
    row |= {"spread": ask - bid, "spread_pct": 200 * (ask - bid) / (ask + bid)}
    bid_qty, ask_qty = totals
    return row | {
        "imbalance": (bid_qty - ask_qty) / (bid_qty + ask_qty + 1e-9),
        "depth_ratio": bid_qty / (ask_qty + 1e-9),
    }


def test_build_books_matches_brute_force(spark, awkward_dir):
    snapshots_by_id = {
        row["snapshot_id"]: row
        for row in generate_edge_case_tables()["depth_snapshots"]
    }
    expected = [
        brute_force_book(snapshots_by_id[snapshot_id], Decimal(tick))
        for snapshot_id, symbol in values(
            Dataset(spark, awkward_dir).usable_snapshots(), "snapshot_id", "symbol"
        )
        for tick in (("0.1", "0.3", "1000") if symbol == "AAA" else ("1",))
    ]
    assert_same_rows(
        book_plans.build_books(spark, awkward_dir),
        make_arrow_table(WIDE_BOOK, expected),
    )


def test_nest_and_flatten_levels_round_trip(spark, awkward_dir):
    log_df = Dataset(spark, awkward_dir).table("order_books")
    assert_same_rows(flatten_levels(nest_levels(log_df)).select(BOOK_LOG.names), log_df)


def test_fill_is_complete_when_notional_equals_budget():
    # In binary floating point the asks would add up to just under 1.
    depth_df = usable(
        asks=[("0.1", 7), ("0.2", 1), ("0.5", "0.2"), (9, 9)],
        bids=[("0.99999999", "1.00000001")],
    )
    fills_df = cost_to_fill(depth_df, 1)
    assert values(fills_df, "side", "levels_used", "is_complete") == [
        ("buy", 3, True),
        ("sell", 1, False),
    ]


def test_depth_flow_compares_by_price_across_hour_boundary():
    books_df = make_book_log(
        make_book(1, "10:59:30", bids=[(99, 5), (98, 2)]),
        make_book(2, "11:00:30", bids=[(100, 1), (99, 3), (99, 1)]),
        make_book(3, "11:01:30.000001"),
    )
    assert values(depth_flow(nest_levels(books_df))) == [
        ("AAA", 1, at("11:00:30"), at("10:59:30"), 1, 3, 0, 0)
    ]

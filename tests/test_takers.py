import random

import pytest

from tapelake.operators.takers import build_taker_orders
from tests.builders import trade, make_trade_log, values


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_taker_orders_match_sequential_reference_for_any_block_size(block_bits):
    rng, orders = random.Random(0), []
    for symbol in ("AAA", "BBB"):
        ts, is_sell, previous = "10:00", False, None
        for trade_id in [
            *(i for i in range(1, 900) if i > 700 or rng.random() < 0.9),
            2**63 - 2,
            2**63 - 1,
        ]:
            if trade_id < 700 and rng.random() < 0.3:
                ts = rng.choice(["10:00", "10:01"])
                is_sell = rng.random() < 0.5
            if previous != (trade_id - 1, ts, is_sell):
                orders.append([])
            orders[-1].append(
                trade(
                    trade_id, ts, rng.randint(1, 9), 0.5, symbol, is_buyer_maker=is_sell
                )
            )
            previous = trade_id, ts, is_sell

    def summarize_order(fills):
        first_fill = fills[0]
        prices = [fill["price"] for fill in fills]
        side, worst_price = (
            ("sell", min(prices))
            if first_fill["is_buyer_maker"]
            else ("buy", max(prices))
        )
        order_key = (
            first_fill["symbol"],
            first_fill["agg_trade_id"],
            fills[-1]["agg_trade_id"],
            first_fill["ts"],
        )
        return (
            *order_key,
            side,
            len(fills) / 2,
            sum(prices) / 2,
            sum(prices) / len(fills),
            prices[0],
            worst_price,
        )

    trades_df = make_trade_log(
        *(fill for fills in orders for fill in fills)
    ).repartition(3)
    assert values(build_taker_orders(trades_df, block_bits)) == list(
        map(summarize_order, orders)
    )

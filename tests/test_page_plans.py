import random

import pytest
from tapelake.jobs.loads import load_write_log
from tapelake.operators.gaps import id_gaps
from tapelake.operators.page_plans import plan_pages
from tests.builders import make_df, pages, values

GAPS_SCHEMA = "symbol string, gap_start long, gap_end long"


@pytest.mark.parametrize(("page_size", "block_bits"), [(7, 5), (100, 3), (1, 20)])
def test_plan_pages_matches_sequential_scan_of_missing_ids(page_size, block_bits):
    rng, expected = random.Random(page_size), []
    stored_ids = {
        symbol: {1, *rng.sample(range(1, 3000), n)}
        for symbol, n in (("A", 2400), ("B", 20), ("C", 2980))
    }
    for symbol, ids in stored_ids.items():
        missing_ids, page_number = sorted(set(range(1, max(ids))) - ids), 0
        while missing_ids:
            ids_in_page = [
                i for i in missing_ids[:page_size] if i < missing_ids[0] + page_size
            ]
            expected.append(
                (
                    symbol,
                    page_number := page_number + 1,
                    ids_in_page[0],
                    ids_in_page[-1],
                    len(ids_in_page),
                )
            )
            missing_ids = missing_ids[len(ids_in_page) :]
    trades = make_df(
        "symbol string, agg_trade_id long",
        [(symbol, i) for symbol, ids in stored_ids.items() for i in ids],
    )
    assert values(plan_pages(id_gaps(trades), page_size, block_bits)) == expected


def test_plan_pages_handles_large_gap_near_int64_max():
    max_id = 2**63 - 2
    page_plan = plan_pages(
        make_df(GAPS_SCHEMA, [("A", max_id - 200_000_000, max_id)]), 1000
    )
    assert page_plan.count() == 200_001
    assert values(page_plan.filter("wanted_ids < 1000")) == [
        ("A", 200_001, max_id, max_id, 1)
    ]

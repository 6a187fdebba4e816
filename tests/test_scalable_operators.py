"""Compare operators that split large groups across partitions with simple in-memory reference implementations."""

import random
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, shiftright
from tapelake.operators.correlation import pair_correlations
from tapelake.operators.gaps import find_gaps_between_runs, find_id_runs, merge_id_runs
from tapelake.operators.graphs import connected_components
from tapelake.operators.ordering import (
    pair_consecutive_rows,
    with_distributed_position,
    running_sum,
    top_n_per_group,
)
from tapelake.operators.quantiles import exact_quantiles
from tapelake.operators.resume import find_resume_points
from tapelake.operators.temporal import asof_join, trailing_sums
from tapelake.schemas import BACKFILL_REQUEST
from tapelake.sources.pages import decode_pages
from tests.builders import at, make_df, page, pages, trade, values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
keyed_numbers = st.lists(
    st.tuples(st.sampled_from("AB"), st.integers(-70, 70)),
    min_size=15,
    max_size=60,
    unique=True,
)


@pytest.fixture(autouse=True, scope="module")
def many_partitions(spark):
    """Disable AQE partition coalescing, which would put small inputs in one partition and hide cross-partition bugs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_points_df(rows):
    return make_df("symbol string, at long", rows).repartition(3)


@few_examples
@given(keyed_numbers)
def test_ranks_running_sums_and_consecutive_pairs(rows):
    groups = {symbol: sorted(x for key, x in rows if key == symbol) for symbol in "AB"}
    ranks = [
        (symbol, x, rank)
        for symbol, xs in groups.items()
        for rank, x in enumerate(xs, 1)
    ]
    block = shiftright("at", 4)

    assert (
        values(with_distributed_position(make_points_df(rows), ["symbol"], ["at"]))
        == ranks
    )
    assert values(top_n_per_group(make_points_df(rows), ["symbol"], ["at"], 4)) == [
        row for row in ranks if row[2] <= 4
    ]
    totals = running_sum(make_points_df(rows), ["symbol"], block, ["at"], "at", "total")
    assert values(totals) == [
        (symbol, x, sum(groups[symbol][:rank]), sum(groups[symbol]))
        for symbol, x, rank in ranks
    ]
    pairs = pair_consecutive_rows(make_points_df(rows), ["symbol"], block, "at", ["at"])
    assert values(pairs) == [
        (symbol, x, previous)
        for symbol, xs in groups.items()
        for previous, x in pairwise(xs)
    ]


@few_examples
@given(keyed_numbers, keyed_numbers)
def test_asof_joins_and_trailing_sums(left_rows, right_rows):
    step_us = 20_000_000

    def make_events_df(rows):
        events = [
            (symbol, at("02:00") + timedelta(microseconds=step_us * x), x)
            for symbol, x in rows
        ]
        return make_df("symbol string, ts timestamp_ntz, x long", events)

    def filter_range(rows, symbol, lo, hi):
        return [x for key, x in rows if key == symbol and lo <= x <= hi]

    backward_df = asof_join(
        make_events_df(left_rows),
        make_events_df(right_rows),
        "before",
        tolerance=3 * step_us,
        salt=col("x") % 3,
    )
    joined_df = asof_join(
        backward_df,
        make_events_df(right_rows),
        "after",
        tolerance=3 * step_us,
        gap=2 * step_us,
        forward=True,
    )
    assert values(joined_df, "symbol", "x", "before.x", "after.x") == [
        (
            s,
            x,
            max(filter_range(right_rows, s, x - 3, x), default=None),
            min(filter_range(right_rows, s, x + 2, x + 5), default=None),
        )
        for s, x in sorted(left_rows)
    ]
    sums = trailing_sums(
        make_events_df(left_rows).withColumn("total", col("x")), ["total"], 7 * step_us
    )
    assert values(sums, "symbol", "x", "total") == [
        (s, x, sum(filter_range(left_rows, s, x - 6, x))) for s, x in sorted(left_rows)
    ]


def test_exact_quantiles_across_signs_and_magnitudes():
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "tied": [0.0, -0.0, 1.0] * 30 + [2.0],
        "close": [1 + rng.random() * 1e-9 for _ in range(50)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
    }
    probabilities = {"least": 0, "low": 0.1, "median": 0.5, "high": 0.75, "most": 1}
    df = make_df(
        "name string, x double", [(name, x) for name, xs in groups.items() for x in xs]
    )
    for name, *actual in exact_quantiles(df, ["name"], "x", probabilities).collect():
        assert actual == pytest.approx(
            np.quantile(groups[name], list(probabilities.values())), rel=1e-12, abs=0
        )


def test_merges_id_runs_and_finds_gaps():
    runs = [
        (1, 9),
        (2, 3),
        (5, 5),
        (10, 10),
        (12, 12),
        (2**20 - 1, 2**20 - 1),
        (2**20, 2**20 + 1),
    ]
    merged_runs = merge_id_runs(
        make_df(
            "symbol string, first_id long, last_id long", [("A", *run) for run in runs]
        )
    )
    assert values(find_gaps_between_runs(merged_runs), "gap_start", "gap_end") == [
        (11, 11),
        (13, 2**20 - 2),
    ]


def test_finds_id_runs_across_bitmap_word_boundaries():
    runs = [(-70, -64), (-2, 62), (64, 64), (127, 300), (2**63 - 2, 2**63 - 1)]
    ids = [
        ("A", trade_id) for first, last in runs for trade_id in range(first, last + 1)
    ]
    actual = find_id_runs(make_df("symbol string, agg_trade_id long", ids * 2))
    assert values(actual, "first_id", "last_id") == [
        runs[0],
        (-2, -1),
        (0, 62),
        *runs[2:],
    ]


def test_resume_cursor_follows_page_chain_across_blocks():
    stride = 100_000
    page_chain = [
        page(i, trade(stride * (i + 1)), from_id=stride * i + 1)
        for i in range(300)
        if i != 250
    ]
    overlapping_page = page(1000, trade(stride * 40), from_id=stride * 10)
    resume_points = find_resume_points(
        decode_pages(pages(*page_chain, overlapping_page)),
        make_df("symbol string, start_id long", [("AAA", 0)]),
    )
    assert values(resume_points) == [("AAA", 0, stride * 250, 221, 49)]


def test_connected_components_handles_long_paths_in_random_order():
    path = random.Random(4).sample(range(60), 60)
    edges = make_df("a long, b long", [*pairwise(path), (70, 79), (71, 79)])
    components = connected_components(
        make_df("node long", [(node,) for node in [*path, 70, 71, 79, 99]]), edges
    )
    assert values(components) == [(node, 0) for node in range(60)] + [
        (70, 70),
        (71, 70),
        (79, 70),
        (99, 99),
    ]


def test_pairwise_correlations_across_symbol_blocks():
    rng = random.Random(5)
    series = {
        f"S{i}": {t: rng.gauss(0, 1) for t in range(20) if rng.random() < 0.75}
        for i in range(9)
    }
    series["flat"] = {t: 0.1 for t in range(20)} | {50: 7.0}
    series["nearly flat"] = {t: 0.1 + 1e-9 * rng.random() for t in range(20)}
    expected = []
    for a, b in combinations(sorted(series), 2):
        x, y = (
            [series[symbol][t] for t in series[a] if t in series[b]]
            for symbol in (a, b)
        )
        if len(x) >= 10:
            expected.append(
                (
                    a,
                    b,
                    len(x),
                    (
                        None
                        if "flat" in (a, b)
                        else pytest.approx(np.corrcoef(x, y)[0, 1])
                    ),
                )
            )

    rows = [
        (symbol, t, x) for symbol, returns in series.items() for t, x in returns.items()
    ]
    actual = pair_correlations(
        make_df("symbol string, ts long, log_return double", rows), panel_symbols=2
    )
    assert values(actual) == expected

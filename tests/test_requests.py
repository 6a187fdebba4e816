"""Test that batched reads match a per-request filter and slice, and shuffle only a small fraction of the log."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from tapelake.operators import paging
from tapelake.operators.requests import (
    answer_book_reads,
    answer_candle_reads,
    answer_trade_reads,
)
from tapelake.operators.write_logs import LogSubset
from tapelake.schemas import READ_REQUEST, TRADES
from tests.builders import (
    at,
    make_book,
    make_book_log,
    make_df,
    trade,
    make_trade_log,
    values,
)

START = at("10:00")


def random_timestamp(rng):
    return START + timedelta(
        seconds=rng.choice([30, rng.randrange(0, 1200, 20), rng.random() * 1200])
    )


def make_request(request_id, endpoint, **fields):
    return {"request_id": request_id, "endpoint": endpoint, "symbol": "AAA"} | fields


@pytest.fixture(scope="module")
def writes():
    """Return trade writes with IDs on both sides of 2**37, many duplicates, and a hot key written hundreds of times."""
    rng = random.Random(0)
    ids = [2**37 + rng.randint(-2000, 2000) for _ in range(3000)] + [2**37] * 400
    rng.shuffle(ids)
    return [
        trade(
            i,
            random_timestamp(rng) if seq % 50 else None,
            seq % 40,
            symbol="AAA" if seq % 7 else "B",
            write_seq=seq,
        )
        for seq, i in enumerate(ids)
    ]


def random_requests(endpoint):
    rng = random.Random(1)
    return [
        make_request(
            request_id,
            endpoint,
            symbol=rng.choice(["AAA", "AAA", "B", "none"]),
            start_time=rng.choice([None, random_timestamp(rng)]),
            end_time=rng.choice([None, random_timestamp(rng)]),
            row_limit=rng.choice([1, 7, 300]),
            row_offset=rng.choice([0, 3, 500]),
            from_tail=rng.random() < 0.5,
            timeframe=rng.choice(["1min", "5min"]),
        )
        for request_id in range(150)
    ]


def expected_trades_in_range(writes, request):
    latest_rows = {(row["symbol"], row["agg_trade_id"]): row for row in writes}.values()
    symbol_rows = (
        row for row in latest_rows if row["symbol"] == request["symbol"] and row["ts"]
    )
    rows_in_range = (
        row
        for row in symbol_rows
        if (request["start_time"] or row["ts"])
        <= row["ts"]
        <= (request["end_time"] or row["ts"])
    )
    return sorted(rows_in_range, key=lambda row: (row["ts"], row["agg_trade_id"]))


def test_log_subset_detects_superseding_writes_outside_time_range():
    log = [trade(1, "10:00"), trade(2, "10:00"), trade(3, "12:00"), trade(70, "10:00")]
    log += [
        trade(1, "12:00", write_seq=80),
        trade(3, "10:00", write_seq=81),
        trade(70, None, write_seq=82),
    ]
    spans = make_df(
        READ_REQUEST,
        [make_request(1, "trades", start_time=at("09:00"), end_time=at("11:00"))],
    )
    subset = LogSubset.of(make_trade_log(*log), TRADES, spans)
    assert values(subset.superseded, "write_seq") == [1, 70]
    assert values(subset.standing(), "write_seq") == [2, 81]


@pytest.mark.parametrize("crowded_slot", [paging.CROWDED_SLOT, 100])
def test_pagination_matches_list_slicing(writes, monkeypatch, crowded_slot):
    monkeypatch.setattr(paging, "CROWDED_SLOT", crowded_slot)
    expected = []
    for request in (requests := random_requests("trades")):
        step = -1 if request["from_tail"] else 1
        page_rows = expected_trades_in_range(writes, request)[::step][
            request["row_offset"] :
        ][: request["row_limit"]][::step]
        expected += [
            (request["request_id"], i, row["agg_trade_id"], row["price"])
            for i, row in enumerate(page_rows, 1)
        ]
    actual = answer_trade_reads(
        make_trade_log(*writes), make_df(READ_REQUEST, requests)
    )
    assert values(actual, "request_id", "position", "agg_trade_id", "price") == expected


def test_candle_reads_match_aggregation_of_filtered_trades(writes):
    expected = []
    for request in (requests := random_requests("ohlcv")):
        interval = timedelta(minutes=int(request["timeframe"][0]))
        prices_by_bucket = defaultdict(list)
        for row in expected_trades_in_range(writes, request):
            if row["price"]:
                prices_by_bucket[(row["ts"] - START) // interval].append(row["price"])
        for bucket in range(
            min(prices_by_bucket, default=0), max(prices_by_bucket, default=-1) + 1
        )[-request["row_limit"] :]:
            prices = prices_by_bucket[bucket]
            ohlc = (
                (prices[0], max(prices), min(prices), prices[-1])
                if prices
                else (None,) * 4
            )
            expected.append(
                (
                    request["request_id"],
                    request["symbol"],
                    START + bucket * interval,
                    *ohlc,
                    len(prices),
                )
            )
    assert (
        values(
            answer_candle_reads(
                make_trade_log(*writes), make_df(READ_REQUEST, requests)
            )
        )
        == expected
    )


def get_shuffle_stats(df):
    """Execute the query and return (row count, column count) for each shuffle."""
    df.toArrow()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        name = (node := nodes.pop()).nodeName()
        if name == "Exchange":
            stats.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.output().size(),
                )
            )
        subplans = (
            [node.executedPlan()]
            if name == "AdaptiveSparkPlan"
            else [node.plan()] if "QueryStage" in name else []
        )
        nodes += subplans + [
            node.children().apply(i) for i in range(node.children().size())
        ]
    return stats


@pytest.fixture
def shuffled(spark, tmp_path, monkeypatch):
    """Provide a function that runs requests against a Parquet log and returns shuffle stats for all steps."""

    def run_requests(handler, log, *requests):
        log.write.parquet(str(tmp_path / "log"))
        write_stats = []
        original_write = DataFrameWriter.parquet

        def write_with_stats(writer, path):
            write_stats.extend(get_shuffle_stats(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_stats)
        result_stats = get_shuffle_stats(
            handler(
                spark.read.parquet(str(tmp_path / "log")),
                make_df(READ_REQUEST, list(requests)),
            )
        )
        return write_stats + result_stats

    return run_requests


@pytest.mark.parametrize(
    ("answer", "endpoint"),
    [(answer_trade_reads, "trades"), (answer_candle_reads, "ohlcv")],
)
def test_selective_read_shuffles_small_fraction_of_log(shuffled, answer, endpoint):
    ids = [*range(1, 40_000), *range(1, 40_000, 100)]
    log = make_trade_log(
        *(
            trade(i, START + timedelta(seconds=i), write_seq=seq)
            for seq, i in enumerate(ids)
        )
    )
    bounds = (
        {"start_time": at("12:00"), "end_time": at("13:00")}
        if endpoint == "ohlcv"
        else {}
    )
    shuffle_stats = shuffled(
        answer, log, make_request(1, endpoint, row_limit=50, **bounds)
    )
    assert 0 < sum(row_count for row_count, _ in shuffle_stats) < len(ids) / 8


def test_reads_of_distant_time_ranges_shuffle_small_fraction_of_log(shuffled):
    ids = [*range(1, 20_000), *range(1, 20_000, 10)]
    log = make_trade_log(
        *(
            trade(i, START + timedelta(minutes=10 * i), write_seq=seq)
            for seq, i in enumerate(ids)
        )
    )
    starts = enumerate([START, START + timedelta(days=128)])
    requests = [
        make_request(
            request_id, "ohlcv", start_time=ts, end_time=ts + timedelta(hours=3)
        )
        for request_id, ts in starts
    ]
    assert (
        0
        < sum(
            row_count for row_count, _ in shuffled(answer_candle_reads, log, *requests)
        )
        < len(ids) / 8
    )


def test_book_levels_are_shuffled_only_for_returned_rows(shuffled):
    log = make_book_log(
        *(make_book(i, START + timedelta(seconds=i % 1900)) for i in range(2000))
    )
    shuffle_stats = shuffled(
        answer_book_reads, log, make_request(1, "orderbook", row_limit=10)
    )
    assert (
        sum(
            row_count for row_count, column_count in shuffle_stats if column_count > 100
        )
        <= 10
    )

"""Tests for the shuffle volume and partition sizes of jobs. All market data is synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tapelake import Dataset, Site
from tapelake.jobs import loads
from tapelake.jobs.candles import merge_and_renew_candles
from tapelake.operators.books import nest_levels
from tapelake.operators.liquidity import depth_flow
from tapelake.plans import books
from tapelake.schemas import BACKFILL_REQUEST, TRADES
from tapelake.session import settings
from tapelake.sources.landing import read_landing_stream, process_backlog
from tapelake.streaming.candles import maintain_candles
from tests.builders import (
    UPLOAD_SCHEMA,
    at,
    make_book,
    make_book_log,
    make_df,
    pages,
    make_snapshot,
    snapshots,
    trade,
    make_trade_log,
    make_upload,
    values,
)
from tests.disk import list_data_files
from tests.test_requests import get_shuffle_stats

ROW_COUNT = 3000


def history():
    return make_trade_log(
        *(trade(i, at("10:00") + timedelta(seconds=i)) for i in range(1, ROW_COUNT + 1))
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a function that runs a job and returns its shuffle count and result.

    The count is the number of rows shuffled by the job's writes and result, in whole multiples of ``ROW_COUNT``.
    """

    def run(job):
        shuffle_stats = []
        original_write = DataFrameWriter.parquet

        def write_with_stats(writer, *args, **kwargs):
            shuffle_stats.extend(get_shuffle_stats(writer._df.select("*")))
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_with_stats)
            if (result := job()) is not None:
                shuffle_stats.extend(get_shuffle_stats(result))
        return sum(num_rows for num_rows, _ in shuffle_stats) // ROW_COUNT, result

    return run


def test_streaming_candles_shuffle_input_once(spark, tmp_path, passes):
    site = Site(spark, str(tmp_path / "site"), daily=False)
    landing_dir = str(tmp_path / "writes")
    log_df = history().union(
        make_trade_log(
            trade(1, "09:00", write_seq=0), trade(2, "12:00", write_seq=ROW_COUNT + 1)
        )
    )
    log_df.write.parquet(landing_dir)
    assert (
        passes(
            lambda: maintain_candles(
                site, read_landing_stream(spark, landing_dir, log_df.schema), "1h"
            ).awaitTermination()
        )[0]
        == 1
    )
    assert values(site.candles("1h").read(), "ts", "volume") == [
        (at("10:00"), ROW_COUNT - 1),
        (at("12:00"), 1),
    ]


def test_backlog_batch_size_can_grow(spark, site, tmp_path):
    history().write.parquet(str(tmp_path / "trades.parquet"))
    feed = Dataset(spark, str(tmp_path)).stream("trades", site, bytes_per_batch=1)
    file_counts = []
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        process_backlog(
            lambda _: file_counts.append(len((feed.folder / "inbox").names("part-*"))),
            feed,
            growth=2**30,
        )
    assert file_counts == [1, 8]


def test_merge_runs_callback_first_and_aborts_if_it_fails(site):
    store = site.store(TRADES)
    store.write(make_trade_log(trade(1, price=1), trade(2, price=2)))

    def check_and_fail(merge):
        assert values(merge.arrivals, "price", "is_stored") == [(20, True), (30, False)]
        assert values(merge.matching, "price") == [2]
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError, match="made-up failure"):
        store.merge(
            make_trade_log(trade(2, "2025-03-10", 20), trade(3, price=30)),
            first=check_and_fail,
        )
    assert values(store.recover().read(), "price") == [1, 2]


def test_initial_load_shuffles_write_log_once(site, passes):
    log_df = history().union(
        make_trade_log(trade(7, "2025-03-10", write_seq=ROW_COUNT + 1))
    )
    shuffle_count, stored_df = passes(
        lambda: loads.load_write_log(site, TRADES, log_df).read()
    )
    assert (
        shuffle_count,
        stored_df.count(),
        values(stored_df.filter("agg_trade_id = 7"), "ts"),
    ) == (1, ROW_COUNT, [at("2025-03-10")])


def test_merge_prunes_date_partitions_between_incoming_rows(site):
    store = loads.load_write_log(
        site,
        TRADES,
        make_trade_log(*(trade(day, f"2025-03-0{day}") for day in (1, 2, 3))),
    )
    # Corrupt the file so that the merge fails if it opens it.
    list_data_files(store)[1].write_bytes(b"not parquet")
    store.merge(make_trade_log(trade(1, "2025-03-01", 10), trade(3, "2025-03-04", 30)))
    assert values(store.read(start="2025-03-03"), "price") == [30]


def test_candle_refresh_shuffles_store_once_and_includes_unchanged_partitions(
    site, passes
):
    loads.load_write_log(
        site, TRADES, history().union(make_trade_log(trade(2**23, "10:59", 7)))
    )
    batch_df = make_trade_log(trade(1, "11:00", 5))
    shuffle_count, refreshed_df = passes(
        lambda: merge_and_renew_candles(site, batch_df)
    )
    expected = [(at("10:00"), 7, ROW_COUNT), (at("11:00"), 5, 1)]
    assert (shuffle_count, values(refreshed_df, "ts", "close", "volume")) == (
        1,
        expected,
    )

    merge_and_renew_candles(site, batch_df)
    assert values(site.candles("1h").read(), "ts", "close", "volume") == expected


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def deep_market(tmp_path, monkeypatch):
    """Write a dataset whose total number of depth levels far exceeds ``LEVELS_PER_TASK`` and return its path."""
    monkeypatch.setattr("tapelake.sources.depth.LEVELS_PER_TASK", 200)
    sides = {
        "bids": [(99 - i, 1) for i in range(20)],
        "asks": [(101 + i, 1) for i in range(20)],
    }
    depth_df = snapshots(
        *(
            make_snapshot(i, at("10:00") + timedelta(seconds=i), **sides)
            for i in range(200)
        )
    )
    depth_df.write.parquet(str(tmp_path / "depth_snapshots.parquet"))
    depth_df.limit(1).select("symbol", lit([1.0]).alias("tick_sizes")).write.parquet(
        f"{tmp_path}/tick_config.parquet"
    )
    return str(tmp_path)


def test_fill_cost_parallelism_scales_with_level_count(spark, deep_market):
    fills_df = books.fill_cost(spark, deep_market)
    assert max_partition_fraction(fills_df) < 0.15
    assert (
        values(fills_df, "side", "levels_used")
        == [("buy", 10)] * 200 + [("sell", 11)] * 200
    )


def test_compaction_shuffles_once_and_skips_compacted_data(site, passes):
    store = site.store(TRADES)
    store.append(
        history().union(
            make_trade_log(
                trade(63, "2025-03-10", write_seq=ROW_COUNT + 1), trade(0, "2025-03-11")
            )
        )
    )
    unaffected_file = list_data_files(store)[-1]
    assert [passes(store.compact)[0] for _ in range(2)] == [1, 0]
    assert values(store.read(), "agg_trade_id") == list(range(ROW_COUNT + 1))
    assert unaffected_file.exists()


@pytest.fixture
def revisions(spark, site):
    """Yield trades to merge into the site's history, one of which matches a stored trade.

    The broadcast threshold is too low for these trades, but still allows broadcasting a list of partitions.
    """
    loads.load_write_log(site, TRADES, history())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1500"}):
        yield [
            trade(ROW_COUNT + i, at("12:00") + timedelta(seconds=i), 5)
            for i in range(100)
        ]


def test_upsert_shuffles_store_once(site, passes, revisions):
    uploads_df = make_df(
        UPLOAD_SCHEMA, (make_upload(i, row) for i, row in enumerate(revisions))
    )
    shuffle_count, stored_df = passes(lambda: loads.upsert_trades(site, uploads_df))
    assert values(stored_df.groupBy("origin").count()) == [
        ("inserted", 99),
        ("kept", ROW_COUNT - 1),
        ("replaced", 1),
    ]
    assert shuffle_count == 1


def test_merge_by_day_shuffles_date_partition_once(site, passes, revisions):
    shuffle_count, report_df = passes(
        lambda: loads.merge_by_day(site, make_trade_log(*revisions))
    )
    assert (shuffle_count, values(report_df)) == (
        1,
        [("AAA", at("10:00").date(), ROW_COUNT, 100, 1, ROW_COUNT + 99)],
    )


def test_depth_flow_parallelism_scales_with_book_count(monkeypatch):
    monkeypatch.setattr("tapelake.operators.liquidity.COMPARED_PER_TASK", 20)
    log_df = make_book_log(
        *(
            make_book(i, at("10:00") + timedelta(minutes=i), bids=[(99, i)])
            for i in range(400)
        )
    )
    changes_df = depth_flow(nest_levels(log_df))
    assert max_partition_fraction(changes_df) < 0.2
    assert values(changes_df, "bid_added", "bid_removed") == [(1, 0)] * 399


def test_build_books_parallelism_scales_with_level_count(spark, deep_market):
    books_df = books.build_books(spark, deep_market)
    assert max_partition_fraction(books_df) < 0.15
    assert values(books_df, "bid_price_15", "ask_cum_qty_15") == [(85, 15)] * 200


def test_cumulative_depth_parallelism_scales_with_level_count(spark, deep_market):
    depth_df = books.cumulative_depth(spark, deep_market)
    assert max_partition_fraction(depth_df) < 0.15
    assert values(depth_df.filter("level_no = 15"), "cum_qty") == [15] * 400


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_build_books_avoids_symbol_skew_without_broadcast_joins(spark, deep_market):
    with settings(spark, NO_BROADCAST_CONF):
        books_df = books.build_books(spark, deep_market)
        assert max_partition_fraction(books_df) < 0.15
        assert values(books_df, "bid_price_15", "ask_cum_qty_15") == [(85, 15)] * 200


def test_cumulative_depth_parallelism_scales_with_tick_count_without_broadcast_joins(
    spark, deep_market
):
    tick_config = [("AAA", [1.0, 0.5, 0.25]), ("AAA", [0.2, 0.1])]
    make_df("symbol string, tick_sizes array<double>", tick_config).write.parquet(
        f"{deep_market}/tick_config.parquet", mode="overwrite"
    )
    with settings(spark, NO_BROADCAST_CONF):
        depth_df = books.cumulative_depth(spark, deep_market).withColumn(
            "task", spark_partition_id()
        )
        deepest_levels = values(depth_df.filter("level_no = 15"), "cum_qty", "task")
    assert [quantity for quantity, _ in deepest_levels] == [15] * 2000
    assert len({partition_id for _, partition_id in deepest_levels}) > 60

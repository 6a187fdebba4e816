"""Tests that streaming jobs match batch results regardless of batch boundaries, redelivery and interruptions."""

import os
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from tapelake.jobs.loads import load_write_log
from tapelake.operators.books import build_books, flatten_levels
from tapelake.plans import sql
from tapelake.sources.dataset import SCHEMAS
from tapelake.sources.landing import read_landing_stream
from tapelake.streaming.candles import (
    closed_candles,
    get_open_minutes_log,
    publish_closed_candles,
    get_excluded_trades_log,
)
from tapelake.streaming.first_seen import emit_trades_once, emitted_trades
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import make_arrow_table, at, page, trade, values
from tests.comparison import assert_same_rows, connect
from tests.disk import stopping_at


class LandingFeed:
    """A landing directory for one table."""

    def __init__(self, spark, root, table):
        self.table = table
        self.folder = root / table
        self.numbers = count(1_700_000_000)
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, str(self.folder), SCHEMAS[table])

    def land(self, *rows):
        mtime = next(self.numbers)
        path = self.folder / f"{mtime}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[self.table], rows), path)
        os.utime(path, (mtime, mtime))

    def land_awkward(self, *halves):
        """Write the given halves (0 or 1) of the edge-case table, sorted in ingestion order, to one landing file."""
        rows = sorted(
            generate_edge_case_tables()[self.table],
            key=lambda row: row[SCHEMAS[self.table].names[0]],
        )
        self.land(
            *(
                row
                for half in halves
                for row in (rows[: len(rows) // 2], rows[len(rows) // 2 :])[half]
            )
        )


@pytest.fixture
def pages(spark, tmp_path):
    return LandingFeed(spark, tmp_path, "trade_pages")


@pytest.fixture
def depth(spark, tmp_path):
    return LandingFeed(spark, tmp_path, "depth_snapshots")


@pytest.fixture
def assert_defined_by(awkward_dir):
    def assert_matches_plan_sql(df, plan):
        expected = connect(awkward_dir).sql(sql.build_plan_sql(plan)).to_arrow_table()
        assert_same_rows(df.select(expected.column_names), expected)

    return assert_matches_plan_sql


def run_with_interruption(start_query, feed, first_half=0):
    """Process half of a table, deliver the full table, interrupt after the first table write, then restart."""
    feed.land_awkward(first_half)
    start_query().awaitTermination()
    feed.land_awkward(0, 1)
    with stopping_at(
        "tapelake.sources.partitioned.PartitionedFiles.save", completed=True
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_large_id_keeps_precision_among_many_duplicates(site, pages):
    duplicate_pages = [page(page_id, trade(page_id << 16)) for page_id in range(100)]
    for batch in (duplicate_pages, [*duplicate_pages, page(100, trade(2**62 + 1))]):
        pages.land(*batch)
        emit_trades_once(site, pages.stream).awaitTermination()
    assert values(emitted_trades(site), "agg_trade_id")[99:] == [99 << 16, 2**62 + 1]


def test_closed_candles_are_final_and_every_trade_is_accounted_for(site, pages):
    def process_batch(*rows):
        pages.land(*rows)
        publish_closed_candles(
            site, pages.stream, grace=timedelta(minutes=1)
        ).awaitTermination()

    process_batch(
        page(1, trade(1, "02:00:10", 5), trade(2, "02:01:10", 6), trade(3, "02:02", 7))
    )
    assert values(closed_candles(site).read(), "ts", "close", "volume") == [
        (at("02:00"), 5, 1)
    ]

    process_batch(
        page(
            2,
            trade(4, "02:00:59.999"),
            trade(2, "02:01:10", 60),
            trade(5, "02:01", 0),
            trade(6, "02:09"),
        ),
        page(3, trade(7, "2030-01-01")),
    )
    expected = [(at("02:00"), 5, 1), (at("02:01"), 60, 1), (at("02:02"), 7, 1)]
    assert values(closed_candles(site).read(), "ts", "close", "volume") == expected
    excluded_df = get_excluded_trades_log(site).read()
    assert values(excluded_df, "agg_trade_id", "reason") == [
        (4, "late"),
        (5, "invalid"),
        (7, "future"),
    ]
    assert values(get_open_minutes_log(site).read_batch(1), "agg_trade_id") == [None, 6]


def test_trades_are_counted_or_excluded_across_back_to_back_batches(spark, site, pages):
    for page_id, timestamps in enumerate(
        [("10:00", "10:10"), ("10:00:30",), ("10:07:59", "10:08", "11:00")]
    ):
        pages.land(
            page(
                page_id,
                *(trade(10 * page_id + i, ts) for i, ts in enumerate(timestamps, 1)),
            )
        )
    stream = read_landing_stream(
        spark, str(pages.folder), SCHEMAS[pages.table], files_per_batch=1
    )
    with stopping_at("tapelake.sources.ledgers.BatchLog.record", 9, completed=True):
        publish_closed_candles(site, stream).awaitTermination()
    publish_closed_candles(site, stream).awaitTermination()

    assert values(closed_candles(site).read(), "ts", "volume") == [
        (at("10:00"), 1),
        (at("10:08"), 1),
        (at("10:10"), 1),
    ]
    assert values(get_excluded_trades_log(site).read(), "ts") == [
        at("10:00:30"),
        at("10:07:59"),
    ]


def test_active_symbol_closes_other_symbols_candles_only_after_idle_timeout(
    site, pages
):
    batches = [
        [page(1, trade(1, "10:00"), symbol="THIN"), page(2, trade(1, "11:00"))],
        [page(3, trade(2, "10:00:30"), symbol="THIN")],
        [page(4, trade(2, "12:01"))],
    ]
    for batch, expected in zip(batches, ([], [], [2]), strict=True):
        pages.land(*batch)
        publish_closed_candles(
            site, pages.stream, idle=timedelta(hours=2)
        ).awaitTermination()
        assert (
            values(closed_candles(site).read().filter("symbol = 'THIN'"), "volume")
            == expected
        )
    assert get_excluded_trades_log(site).read().isEmpty()


def test_backlog_is_processed_in_multiple_batches(spark, site, tmp_path, monkeypatch):
    monkeypatch.setattr("tapelake.sources.landing.BYTES_PER_BATCH", 1)
    backlog = LandingFeed(spark, tmp_path, "trade_pages")
    for page_id in range(3):
        backlog.land(page(page_id, trade(page_id)))
    query = emit_trades_once(site, backlog.stream)
    query.awaitTermination()
    assert (query.lastProgress.batchId, emitted_trades(site).count()) == (2, 3)

"""Tests for the data that batch jobs write to a site. Job reports are checked against SQL elsewhere."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tapelake import Dataset, Site
from tapelake.folders import stage
from tapelake.jobs import loads, quarantine, sync
from tapelake.jobs.candles import merge_and_renew_candles, save_candles
from tapelake.operators.books import flatten_levels
from tapelake.operators.candles import candles
from tapelake.operators.validation import filter_valid_trades
from tapelake.schemas import BACKFILL_REQUEST, BOOK_LOG, BOOKS, TRADES
from tapelake.sources.tables import UnfinishedChange
from tests.builders import (
    UPLOAD_SCHEMA,
    at,
    make_book,
    make_book_log,
    make_df,
    page,
    pages,
    make_snapshot,
    snapshots,
    trade,
    make_trade_log,
    make_upload,
    values,
)
from tests.comparison import assert_same_rows
from tests.disk import list_data_files, stopping_at


@pytest.fixture
def other_site(spark, tmp_path):
    return Site(spark, str(tmp_path / "other"))


def test_trade_load_is_idempotent_after_interruption(site):
    store = loads.load_write_log(site, TRADES, make_trade_log(trade(1), trade(3)))
    fetched = pages(
        page(1, trade(2), trade(3, price=5), trade(4), trade(5, "2025-03-10")),
        page(2, http_status=500),
    )

    with stopping_at("tapelake.jobs.loads.refresh_hot"):
        loads.update_trades(site, fetched, hot_rows=2)
    files_before_rerun = list_data_files(store)
    report = loads.update_trades(site, fetched, hot_rows=2)

    assert values(report) == [("AAA", 5, 0, None, None, 4, 1)]
    assert list_data_files(store) == files_before_rerun
    assert values(store.read(), "agg_trade_id", "price") == [
        (1, 100),
        (3, 100),
        (4, 100),
        (5, 100),
    ]
    assert values(site.hot(TRADES).read(), "agg_trade_id") == [4, 5]
    assert values(site.rejects("pages").read(), "page_id", "problem") == [(2, "failed")]


def test_load_with_row_limit_and_symbol_filter_resumes_from_cursor(site):
    fetched = pages(page(1, *map(trade, range(1, 6))), page(2, trade(1), symbol="BBB"))
    for expected in ([1, 2], [1, 2, 3, 4]):
        loads.update_trades(site, fetched, symbols=["AAA"], max_trades=2, hot_rows=None)
        assert values(site.store(TRADES).read(), "agg_trade_id") == expected
    assert not site.hot(TRADES).folder.exists()


def test_book_load_replaces_entire_rows_and_preserves_other_tick_sizes(site):
    bid_levels = [(99, 1), (98, 1), (97, 1)]
    store = loads.load_write_log(
        site,
        BOOKS,
        make_book_log(
            make_book(1, bids=bid_levels), make_book(2, tick_size=5.0, bids=bid_levels)
        ),
    )
    fetched = snapshots(
        make_snapshot(1, bids=[(50, 1), (49, 1), (48, 1)]),
        make_snapshot(2, "11:00", asks=[]),
    )
    for _ in range(2):
        loads.update_books(site, fetched, tick_sizes={"AAA": [1]}, levels=2, hot_rows=1)
        assert values(
            flatten_levels(store.read()), "tick_size", "bid_price_1", "bid_price_3"
        ) == [(1, 50, None), (5, 99, 97)]
    assert values(site.hot(BOOKS).read(), "tick_size") == [5]
    assert values(site.rejects("snapshots").read(), "problem") == ["empty_side"]


def test_upsert_keeps_latest_parseable_record(site):
    loads.load_write_log(site, TRADES, make_trade_log(trade(1), trade(2)))
    prices = [(2, "102"), (3, "103"), (3, "104"), (3, "?")]
    batch = make_df(
        UPLOAD_SCHEMA,
        [
            make_upload(i, trade(trade_id), price=price)
            for i, (trade_id, price) in enumerate(prices)
        ],
    )
    for origin in ("inserted", "replaced"):
        stored = loads.upsert_trades(site, batch)
        assert values(stored, "price", "origin") == [
            (100, "kept"),
            (102, "replaced"),
            (104, origin),
        ]
    assert values(site.rejects("uploads").read(), "price") == ["?"]


def test_upsert_rejects_batch_with_missing_column_before_writing(site):
    with pytest.raises(ValueError, match="symbol"):
        loads.upsert_trades(
            site, make_df(UPLOAD_SCHEMA, [make_upload(1, trade(1))]).drop("symbol")
        )
    assert not site.folder.exists()


def test_rejects_unsupported_compression_codec(spark, tmp_path):
    with pytest.raises(ValueError, match="snappy, gzip, zstd"):
        Site(spark, str(tmp_path), compression="rar").store(TRADES)


@pytest.mark.parametrize(
    ("inclusive", "expected"), [(False, [1, 3]), (True, [1, 2, 3])]
)
def test_sync_copies_rows_at_watermark_only_if_inclusive(
    site, other_site, inclusive, expected
):
    loads.load_write_log(
        site, TRADES, make_trade_log(trade(1), trade(2), trade(3, "10:01"))
    )
    replica = loads.load_write_log(other_site, TRADES, make_trade_log(trade(1)))
    source_files = list_data_files(site)

    with stopping_at("tapelake.sources.partitioned.PartitionedFiles.save"):
        sync.sync_store(site, other_site, TRADES, inclusive=inclusive)
    sync.sync_store(site, other_site, TRADES, inclusive=inclusive)

    assert values(replica.read(), "agg_trade_id") == expected
    assert list_data_files(site) == source_files


def test_sync_fails_until_incomplete_source_write_is_recovered(site, other_site):
    store = loads.load_write_log(
        site, TRADES, make_trade_log(trade(1), trade(3, "2025-03-11"))
    )
    with stopping_at(
        "tapelake.sources.partitioned.PartitionedFiles.save", completed=True
    ):
        store.merge(make_trade_log(trade(2, "2025-03-10"), trade(3, "2025-03-11", 7)))
    with pytest.raises(UnfinishedChange):
        sync.sync_store(site, other_site, TRADES)
    store.recover()
    sync.sync_store(site, other_site, TRADES)
    assert values(other_site.store(TRADES).read(), "agg_trade_id") == [1, 2, 3]


def test_load_cleans_up_staged_data_except_report(site, other_site, monkeypatch):
    monkeypatch.setattr(
        "tapelake.folders.scratch_folder",
        lambda _, purpose: other_site.folder.fresh(purpose),
    )
    report = loads.update_trades(site, pages(page(1, trade(1))))
    assert (len(other_site.folder.names()), values(report, "new_rows")) == (1, [1])


def test_sync_preserves_all_book_levels(site, other_site):
    log = make_book_log(
        make_book(
            1, bids=[(99 - level, None if level == 3 else level) for level in range(15)]
        )
    )
    loads.load_write_log(site, BOOKS, log)
    assert values(sync.sync_store(site, other_site, BOOKS), "synced_rows") == [1]
    assert values(sync.sync_store(site, other_site, BOOKS), "synced_rows") == [0]
    assert_same_rows(
        flatten_levels(other_site.store(BOOKS).read()).select(BOOK_LOG.names), log
    )


def corrupt_files(paths):
    # Simulate corruption so that any job that reads one of these files fails.
    for path in paths:
        path.write_bytes(b"not parquet")


def test_incremental_load_skips_old_date_partitions(site):
    trade_store = loads.load_write_log(
        site,
        TRADES,
        make_trade_log(trade(1, "2025-01-01"), trade(7, "2025-01-02"), trade(3)),
    )
    book_store = loads.load_write_log(
        site, BOOKS, make_book_log(make_book(1, "2025-01-01"), make_book(2))
    )
    corrupt_files(list_data_files(trade_store)[:-1] + list_data_files(book_store)[:-1])

    report = loads.update_trades(site, pages(page(1, trade(6), trade(8))), hot_rows=2)
    assert values(report, "cursor_id", "new_rows", "stored_rows") == [(7, 1, 4)]
    assert values(site.hot(TRADES).read(), "agg_trade_id") == [3, 8]
    assert values(
        loads.update_books(site, snapshots(make_snapshot(1, "10:01")), hot_rows=2),
        "stored_rows",
    ) == [3]


def test_sync_reads_only_the_partitions_it_copies(site, other_site):
    history = make_trade_log(
        trade(1, "2025-01-01"), trade(2), trade(1, "2025-01-01", symbol="IDLE")
    )
    source, replica = (
        loads.load_write_log(current_site, TRADES, history)
        for current_site in (site, other_site)
    )
    corrupt_files(list_data_files(source) + list_data_files(replica))
    assert values(
        sync.sync_store(site, other_site, TRADES), "synced_rows", "target_rows"
    ) == [(0, 1), (0, 2)]

    source.merge(make_trade_log(trade(3, "2025-03-10")))
    report = sync.sync_store(site, other_site, TRADES, symbols=["AAA"])
    assert values(report) == [("AAA", at("10:00"), 1, 3, at("2025-03-10"))]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, site, awkward_dir):
    log = Dataset(spark, awkward_dir).table("trades")
    quarantine.validate_and_route_trades(site, log)
    quarantined_df = quarantine.validate_and_route_trades(site, log)
    valid_df = spark.read.parquet((site.folder / "valid/trades").path)
    assert_same_rows(valid_df.unionByName(quarantined_df.drop("violations")), log)


def test_save_candles_overwrites_only_the_given_timeframe(site):
    trades = make_trade_log(trade(1), trade(2, "12:00"), trade(1, symbol="BBB"))
    save_candles(site, trades, "1D")
    assert save_candles(site, trades, "1h").count() == 4
    assert values(
        save_candles(site, make_trade_log(trade(1)), "1h"), "symbol", "ts"
    ) == [("AAA", at("10:00"))]
    assert site.candles("1D").read().count() == 2


def test_incremental_candle_refresh_matches_full_rebuild_after_interruption(
    spark, site, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    store = loads.load_write_log(site, TRADES, dataset.table("trades"))
    save_candles(site, filter_valid_trades(store.read()))
    fetched = stage(dataset.fetched_trades())

    with stopping_at("tapelake.sources.tables.Table.merge", 2, completed=True):
        merge_and_renew_candles(site, fetched)
    merge_and_renew_candles(site, fetched)

    assert_same_rows(
        site.candles("1h").read().dropna(),
        candles(filter_valid_trades(store.read()), dense=False),
    )

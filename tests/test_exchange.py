"""Tests for archive import and JSON envelope import and export."""

import json
import math
import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tapelake import Dataset
from tapelake.jobs import exchange
from tapelake.operators.books import flatten_levels
from tapelake.operators.candles import candles
from tapelake.plans import reads
from tapelake.schemas import API_RESPONSE, BOOKS, CANDLE, TRADE, TRADE_COLUMNS, TRADES
from tapelake.session import settings
from tapelake.sources.archive import read_archive_files
from tapelake.sources.envelopes import CANDLES
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import at, make_book, make_df, trade, make_trade_log, values
from tests.comparison import assert_same_rows


def write_archive_file(path, rows, written_at, time_unit="ns", without=()):
    pdf = (
        pd.DataFrame(rows)
        .drop(columns=["write_seq", *without])
        .rename(columns={"ts": "timestamp"})
    )
    pdf.astype({"timestamp": f"datetime64[{time_unit}]"}).to_parquet(path)
    os.utime(path, (written_at, written_at))


def test_imports_trade_files_with_mixed_schemas(site, tmp_path):
    write_archive_file(
        tmp_path / "AAA.parquet", [trade(1), trade(2)], 100, without=["is_best_match"]
    )
    write_archive_file(
        tmp_path / "AAA_20250310.parquet",
        [trade(2, price=5), trade(2, "02:30", 6)],
        200,
        "ms",
    )
    write_archive_file(tmp_path / "AAA_hot.parquet", [trade(3)], 300)
    write_archive_file(tmp_path / "AAA_copy.parquet", [trade(4)], 300)
    # Simulate a temporary file left by an interrupted write.
    (tmp_path / "AAA.parquet.tmp").write_text("PAR1")

    for _ in range(2):
        store = exchange.import_archive_folder(site, TRADES, str(tmp_path))
        expected = [(1, at("10:00"), 100, None), (2, at("02:30"), 6, True)]
        assert (
            values(store.read(), "agg_trade_id", "ts", "price", "is_best_match")
            == expected
        )


def test_import_limits_batch_size_and_prefers_latest_modified_file(
    spark, site, tmp_path
):
    (folder := tmp_path / "archive").mkdir()
    assert exchange.import_archive_folder(site, TRADES, str(folder)).read().isEmpty()
    for day in range(1, 6):
        rows = [
            trade(0, f"2025-03-0{day}", day, symbol="BTC-USD"),
            trade(day, symbol="BTC-USD"),
        ]
        write_archive_file(
            folder / f"BTC-USD_2025030{day}.parquet", rows, written_at=100 - day
        )
    batches = read_archive_files(spark, str(folder), TRADE, files_per_wave=2)
    assert [
        values(batch.where("agg_trade_id > 0"), "agg_trade_id") for batch in batches
    ] == [[4, 5], [2, 3], [1]]

    store = exchange.import_archive_folder(site, TRADES, str(folder), files_per_wave=2)
    assert values(store.read(), "agg_trade_id", "price") == [
        (0, 1),
        *((day, 100) for day in range(1, 6)),
    ]


def test_large_archive_file_is_split_across_tasks(spark, tmp_path):
    file_name = "A+[1] %41.parquet"
    pdf = pd.DataFrame({"agg_trade_id": range(20_000), "timestamp": at("02:30")})
    pdf.to_parquet(
        tmp_path / file_name, row_group_size=1000, use_deprecated_int96_timestamps=True
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        (batch,) = read_archive_files(spark, str(tmp_path), TRADE)
        rows = batch.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) > 2
    assert {(row.file_name, row.ts_ns) for row in rows} == {
        (file_name, pdf.timestamp[0].value)
    }
    assert all(row.row_seq == row.agg_trade_id for row in rows)


def test_imports_book_files_with_mixed_depths_and_tick_size_types(site, tmp_path):
    write_archive_file(
        tmp_path / "AAA.parquet",
        [make_book(1, tick_size=10, bids=[(90, 1), (80, 2)])],
        100,
    )
    write_archive_file(
        tmp_path / "BBB.parquet", [make_book(1, tick_size=0.1, symbol="BBB")], 100
    )
    store = exchange.import_archive_folder(site, BOOKS, str(tmp_path))
    assert values(
        flatten_levels(store.read()), "symbol", "tick_size", "bid_cum_qty_2"
    ) == [("AAA", 10, 3), ("BBB", 0.1, None)]


def test_exported_trade_json_matches_stored_values(spark, awkward_dir):
    latest = {
        (row["symbol"], row["agg_trade_id"]): row
        for row in generate_edge_case_tables()["trades"]
    }
    expected = {}
    for row in sorted(
        (row for row in latest.values() if row["ts"]),
        key=lambda row: (row["ts"], row["agg_trade_id"]),
    ):
        record = {name: row[name] for name in TRADE_COLUMNS if name != "ts"}
        record |= {
            name: 0
            for name in ("price", "quantity")
            if row[name] is None or not math.isfinite(row[name])
        }
        expected.setdefault(row["symbol"], []).append(
            record | {"timestamp": row["ts"].isoformat(" ", "milliseconds")}
        )

    exported = reads.export_records(spark, awkward_dir).collect()

    assert sorted(row.symbol for row in exported) == sorted(expected)
    for symbol, count, first_time, last_time, body in exported:
        records = expected[symbol]
        assert json.loads(body) == {
            "symbol": symbol,
            "count": len(records),
            "data": records,
        }
        assert (count, first_time, last_time) == (
            len(records),
            records[0]["timestamp"],
            records[-1]["timestamp"],
        )


def received(site, envelopes, endpoint, record_type):
    response_columns = {
        "response_id": xxhash64("symbol"),
        "endpoint": lit(endpoint),
        "http_status": lit(200),
    }
    exchange.import_envelopes(
        site, envelopes.withColumns(response_columns).select(API_RESPONSE.names)
    )
    return exchange.get_imported_records(site, record_type).read()


def test_candle_export_import_round_trip(spark, site, awkward_dir):
    records = received(site, reads.export_candles(spark, awkward_dir), CANDLES, CANDLES)
    assert_same_rows(
        records.select(CANDLE.names),
        candles(Dataset(spark, awkward_dir).clean_trades(), last=100),
    )
    assert set(values(records, "timeframe")) == {"1h"}


def test_malformed_fields_are_parsed_as_null(site):
    # Synthetic record with malformed values that a plain cast would accept.
    record = {
        "price": "1d",
        "quantity": "0x1p3",
        "is_buyer_maker": "yes",
        "agg_trade_id": 7,
        "is_best_match": False,
    }
    body = json.dumps({"symbol": "A", "data": [record]})
    exchange.import_envelopes(site, make_df(API_RESPONSE, [(1, TRADES, 200, body)]))
    assert values(exchange.get_imported_records(site, TRADES).read(), *record) == [
        (None, None, None, 7, False)
    ]


def test_export_keeps_latest_rows_and_does_not_overwrite(site):
    trades = make_trade_log(
        trade(1, "12:00"), trade(2, "10:00"), trade(3, "11:00:00.0019")
    )
    exported = exchange.export_trades(trades, site.folder, limit=2)
    assert values(exported, "record_count", "first_time") == [
        (2, "2025-03-09 11:00:00.001")
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        exchange.export_trades(trades, site.folder)


def test_invalid_responses_are_rejected_with_raw_body(site):
    responses = make_df(
        API_RESPONSE, [(1, TRADES, 403, "{}"), (2, TRADES, 200, '{"data":[]}')]
    )
    exchange.import_envelopes(site, responses)
    rejects = site.rejects("responses").read()
    assert values(rejects, "problem", "body") == [
        ("failed", "{}"),
        ("malformed", '{"data":[]}'),
    ]

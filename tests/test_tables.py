import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tapelake import Site
from tapelake.folders import stage
from tapelake.schemas import TRADE_LOG, TRADES
from tapelake.sources.layouts import STORED_TRADE
from tapelake.sources.ledgers import BatchLog, AppendOnlyTable
from tapelake.sources.partitioned import PartitionedFiles
from tapelake.sources.tables import UnfinishedChange
from tests.builders import at, trade, make_trade_log, values
from tests.disk import assert_inventory_matches_data, list_data_files, stopping_at

MONDAY = "2025-02-10 12:00"
TUESDAY = "2025-02-11 12:00"
WEDNESDAY = "2025-02-12 12:00"


@pytest.fixture
def store(site):
    store = site.store(TRADES)
    store.write(
        make_trade_log(
            trade(1, MONDAY, 1),
            trade(2, TUESDAY, 2),
            trade(3, TUESDAY, 3),
            trade(4, None, 4),
        )
    )
    return store


def test_missing_table_reads_as_empty_with_full_schema(site):
    df = site.store(TRADES).read(["AAA"], MONDAY, TUESDAY)
    assert df.schema == STORED_TRADE
    assert df.count() == 0


def test_time_bounds_are_inclusive_and_exclude_null_timestamps(store):
    assert values(store.read(), "agg_trade_id") == [1, 2, 3, 4]
    assert values(store.read(start=TUESDAY), "agg_trade_id") == [2, 3]
    assert values(store.read(end="2025-02-10T07:00-05:00"), "agg_trade_id") == [1]


def test_arbitrary_symbol_strings_round_trip(site):
    symbols = [
        "",
        " ",
        "a",
        "A",
        "a b",
        "a+b",
        "../x",
        "%41",
        "a@1",
        "日本",
        "007",
        "it's*",
    ]
    symbols += [
        "__HIVE_DEFAULT_PARTITION__",
        "back\\slash",
        "${spark.app.name}",
        "A\n",
        "X" * 300,
    ]
    store = site.store(TRADES)
    store.write(make_trade_log(*(trade(1, symbol=symbol) for symbol in symbols)))
    assert store.symbols() == set(symbols)
    assert values(store.read(symbols[::2]), "symbol") == sorted(symbols[::2])


def test_reads_prune_partitions(store):
    store.append(make_trade_log(trade(1, TUESDAY, symbol="BBB")))
    for path in list_data_files(store):
        if "2025-02-11/symbol_block=AAA" not in str(path):
            # Corrupt the file so that any read that opens it fails.
            path.write_bytes(b"not parquet")
    assert store.read(["AAA"], TUESDAY, WEDNESDAY).count() == 2
    assert (
        store.read_folders(
            stage(store.folders_for(make_trade_log(trade(2, TUESDAY))))
        ).count()
        == 2
    )
    assert store.symbols() == {"AAA", "BBB"}


def test_files_are_sorted_and_partitioned_by_symbol_block(spark, tmp_path):
    store = Site(spark, str(tmp_path), daily=False).store(TRADES)
    store.write(
        make_trade_log(
            trade(1, None),
            trade(3, MONDAY),
            trade(2, TUESDAY),
            trade(4, MONDAY),
            trade(2**23, MONDAY),
        )
    )
    assert [
        pq.read_table(path)["agg_trade_id"].to_pylist()
        for path in list_data_files(store)
    ] == [[3, 4, 2, 1], [2**23]]
    assert not Site(spark, str(tmp_path)).store(TRADES).layout.daily


def test_merge_rewrites_only_affected_partitions(store):
    files_before = list_data_files(store)
    store.merge(make_trade_log(trade(2, TUESDAY, 20), trade(5, WEDNESDAY, 5)))
    assert values(store.read(), "price") == [1, 3, 4, 5, 20]
    assert [path.parts[-3] for path in files_before if not path.exists()] == [
        "date=2025-02-11"
    ]


@pytest.mark.parametrize("ts", ["2025-02-10 11:00", MONDAY])
def test_merging_out_of_order_row_keeps_file_sorted(store, ts):
    store.merge(make_trade_log(trade(0, ts)))
    (monday_file,) = (
        path for path in list_data_files(store) if "2025-02-10" in str(path)
    )
    assert pq.read_table(monday_file)["agg_trade_id"].to_pylist() == [0, 1]


def test_empty_merge_is_noop(store):
    files_before = list_data_files(store)
    store.merge(make_trade_log())
    assert list_data_files(store) == files_before


def test_merge_removes_moved_row_from_old_date_partition(store):
    store.merge(
        make_trade_log(trade(1, WEDNESDAY), trade(4, WEDNESDAY), trade(2, None))
    )
    expected = [(1, at(WEDNESDAY)), (2, None), (3, at(TUESDAY)), (4, at(WEDNESDAY))]
    assert values(store.read(), "agg_trade_id", "ts") == expected


def test_merge_lists_only_date_partitions_that_may_contain_its_keys(store, monkeypatch):
    scanned_paths = set()
    original_scan = PartitionedFiles.scan
    monkeypatch.setattr(
        PartitionedFiles,
        "scan",
        lambda files, paths: scanned_paths.update(paths) or original_scan(files, paths),
    )
    store.merge(make_trade_log(trade(1, WEDNESDAY)))
    assert scanned_paths == {f"{store.folder.path}/date=2025-02-10/symbol_block=AAA@0*"}


def test_merge_skips_partitions_of_other_symbols(store):
    store.append(
        make_trade_log(trade(1, TUESDAY, symbol="BBB"), trade(1, TUESDAY, symbol="CCC"))
    )
    (unrelated_file,) = (
        path for path in list_data_files(store) if "=BBB@" in str(path)
    )
    # Corrupt the file so that the merge fails if it opens it.
    unrelated_file.write_bytes(b"not parquet")
    store.merge(
        make_trade_log(trade(2, TUESDAY, 20), trade(1, TUESDAY, 30, symbol="CCC"))
    )
    assert values(store.read(["AAA", "CCC"]), "price") == [1, 3, 4, 20, 30]


def test_missing_inventory_is_rebuilt(spark, store, tmp_path):
    shutil.copytree(store.folder.path, tmp_path / "copy/trades")
    copied_store = Site(spark, str(tmp_path / "copy")).store(TRADES)
    for trade_id in (1, 2):
        copied_store.merge(make_trade_log(trade(trade_id, WEDNESDAY)))
    assert values(copied_store.read(), "agg_trade_id") == [1, 2, 3, 4]
    assert_inventory_matches_data(copied_store)


def test_recreated_store_does_not_reuse_stale_inventory(store):
    shutil.rmtree(store.folder.path)
    store.write(make_trade_log(trade(9, TUESDAY, symbol="BBB")))
    assert_inventory_matches_data(store)


def test_compaction_keeps_latest_write_and_skips_compacted_partitions(store):
    store.merge(
        make_trade_log(trade(2, WEDNESDAY, 555, write_seq=None)), across_days=False
    )
    monday_file = list_data_files(store)[0]
    store.compact()
    compacted_files = list_data_files(store)
    store.compact()
    assert values(store.read(), "price") == [1, 3, 4, 555]
    assert monday_file.exists()
    assert list_data_files(store) == compacted_files


def test_date_partitions_can_be_merged_independently(store):
    store.merge(
        make_trade_log(
            trade(1, TUESDAY, 10), trade(2, TUESDAY, 20), trade(4, None, 40)
        ),
        across_days=False,
    )
    assert values(store.read(), "price") == [1, 3, 10, 20, 40]


def test_older_version_does_not_replace_newer_version(store):
    updates_df = make_trade_log(
        trade(2, WEDNESDAY, 20, write_seq=1), trade(3, TUESDAY, 30, write_seq=9)
    )
    store.merge(updates_df, version=["write_seq"])
    assert values(store.read(), "price") == [1, 2, 4, 30]


def test_merge_leaves_one_file_per_partition(site):
    store = site.store(TRADES)
    for trade_id in range(3):
        store.merge(make_trade_log(trade(trade_id, f"10:0{trade_id}")))
        assert len(list_data_files(store)) == 1
    assert store.read().count() == 3


@pytest.mark.parametrize(
    ("step", "completed"),
    [
        ("partitioned.PartitionedFiles.save", False),
        *(("inventory.Inventory.renew", done) for done in (False, True)),
    ],
)
def test_interrupted_merge_is_completed_on_recovery(store, step, completed):
    with stopping_at(f"tapelake.sources.{step}", completed=completed):
        store.merge(
            make_trade_log(
                trade(1, TUESDAY, 10), trade(2, TUESDAY, 20), trade(5, WEDNESDAY, 5)
            )
        )
    if step.endswith("save"):
        # Simulate the worst case: Spark has deleted a partition but not yet committed its replacement.
        shutil.rmtree(Path(store.folder.path, "date=2025-02-11"))
    for read in (store.read, store.inventory):
        with pytest.raises(UnfinishedChange):
            read()
    assert values(store.recover().read(), "price") == [3, 4, 5, 10, 20]
    assert_inventory_matches_data(store)

    store.merge(make_trade_log(trade(2, TUESDAY, 200)))
    assert values(store.recover().read(), "price") == [3, 4, 5, 10, 200]


def test_failed_transform_keeps_data_files_and_cleans_up_staging(store):
    files_before = list_data_files(store)
    with pytest.raises(Exception, match="made-up failure"):
        store.rewrite(lambda df: df.withColumn("price", raise_error("made-up failure")))
    assert list_data_files(store) == files_before
    assert (store.folder / "_staged").names() == []


def test_append_does_not_commit_orphaned_task_files(site, store):
    monday_file = list_data_files(store)[0]
    ledger = AppendOnlyTable(site.folder / "ledger", ["agg_trade_id"])
    for table, partition_dirs in ((store, monday_file.parts[-3:-1]), (ledger, ())):
        orphan_file = Path(
            table.folder.path,
            "_temporary/0/task_0_0000_m_000000",
            *partition_dirs,
            "part-left.parquet",
        )
        orphan_file.parent.mkdir(parents=True)
        shutil.copy(monday_file, orphan_file)
    store.append(make_trade_log(trade(5, WEDNESDAY)))
    ledger.add(make_trade_log(trade(5)))
    assert values(store.read(), "agg_trade_id") == [1, 2, 3, 4, 5]
    assert values(ledger.read(), "agg_trade_id") == [5]


def test_replace_clears_only_partitions_in_scope(store):
    store.append(make_trade_log(trade(1, MONDAY, 7, symbol="BBB")))
    store.replace(make_trade_log(trade(9, TUESDAY, 9)), ["AAA"])
    assert values(store.read(), "price") == [7, 9]


def test_expiry_soft_deletes_partitions_at_user_provided_location(store):
    files_before = list_data_files(store)
    store.expire(date(2025, 2, 11))
    store.expire(date(2025, 1, 1))
    assert values(store.read(), "agg_trade_id") == [2, 3, 4]
    assert list_data_files(store) == files_before
    assert [Path(folder.path).name for folder in store.expired_folders().values()] == [
        "date=2025-02-10"
    ]


def test_rows_written_after_expiry_are_readable_until_next_expiry(store):
    store.expire(date(2205, 1, 1), undated=True)
    store.merge(
        make_trade_log(trade(2, TUESDAY, 20), trade(5, None, 5), trade(6, WEDNESDAY, 6))
    )
    assert values(store.read(), "price") == [5, 6, 20]
    assert values(
        store.matching(make_trade_log(trade(1), trade(2), trade(3))), "price"
    ) == [20]
    assert list(store.expired_folders()) == [date(2025, 2, 10)]

    store.merge(make_trade_log(trade(2, TUESDAY, 200)))
    assert values(store.read(), "price") == [5, 6, 200]
    store.expire(date(2025, 2, 12))
    assert values(store.read(), "price") == [5, 6]


def test_expiry_deletes_partitions_of_scratch_site(spark):
    store = Site.scratch(spark).store(TRADES)
    store.write(make_trade_log(trade(1, MONDAY), trade(2, TUESDAY), trade(3, None)))
    tuesday_file = list_data_files(store)[1]
    store.expire(date(2025, 2, 11), undated=True)
    assert list_data_files(store) == [tuesday_file]


def test_append_only_table_deduplicates_by_key(site):
    ledger = AppendOnlyTable(site.folder / "ledger", ["agg_trade_id", "ts"])
    ledger.add(make_trade_log(trade(1, None), trade(1, None), trade(2)))
    ledger.add(make_trade_log(trade(1, None), trade(3)))
    assert values(ledger.read(), "agg_trade_id") == [1, 2, 3]


def test_replayed_batch_overwrites_previous_attempt(site):
    log = BatchLog(site.folder / "log", TRADE_LOG)
    for batch_id in (0, 1, 1):
        log.record(make_trade_log(trade(batch_id)), batch_id)
    assert values(log.read(), "agg_trade_id", "batch_id") == [(0, 0), (1, 1)]

"""Jobs that replicate a source site to a target site. The source is never modified."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tapelake.folders import cache_in_scope, stage, staging_scope
from tapelake.operators.cursors import after_time
from tapelake.schemas import BOOKS
from tapelake.sources.site import Site
from tapelake.sources.tables import Table, filter_by_symbols


@staging_scope()
def sync_store(
    source: Site,
    target: Site,
    data_type: str,
    *,
    symbols: Collection[str] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Copy rows newer than the target's latest timestamp per symbol, and return a report on both sites' symbols.

    If an earlier sync stopped partway through rows with the same timestamp, the rest are permanently skipped.
    ``inclusive`` fills these gaps by recopying the rows at the cursor. A source with an incomplete write is rejected,
    because the cursor could advance past its missing rows.

    Cursors and totals come from the two inventories, so only partitions that supply or receive rows are read.
    """
    _require_site(source)
    source_store = source.store(data_type)
    target_store = target.store(data_type).recover()
    cursors = stage(
        _get_symbol_totals(target_store, symbols).select(
            "symbol", col("latest_time").alias("cursor_time")
        )
    )
    partitions = filter_by_symbols(source_store.inventory(), symbols).withColumnRenamed(
        "last_time", "ts"
    )
    candidate_rows = source_store.read_folders(
        stage(after_time(partitions, cursors, inclusive=inclusive))
    )
    rows_to_sync = cache_in_scope(
        after_time(candidate_rows, cursors, inclusive=inclusive)
    )
    # Ingestion sequence numbers order responses within one site and are meaningless at another.
    target_store.merge(rows_to_sync.drop("page_id", "page_position", "snapshot_id"))

    count_aggs = {"synced_rows": F.count("*")}
    if data_type == BOOKS:
        count_aggs["synced_snapshots"] = count_distinct("ts")
    synced = rows_to_sync.groupBy("symbol").agg(
        *(count.alias(name) for name, count in count_aggs.items())
    )
    report = (
        _get_symbol_totals(target_store, symbols)
        .join(cursors, "symbol", "left")
        .join(synced, "symbol", "left")
    )
    report = report.fillna(0, list(count_aggs))
    return stage(
        report.select(
            "symbol", "cursor_time", *count_aggs, "target_rows", "latest_time"
        ),
        result=True,
    )


@staging_scope()
def sync_hot(
    source: Site,
    target: Site,
    data_type: str,
    *,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the target's hot rows for each symbol in the source's hot table, and return a per-symbol report.

    Target rows are overwritten even if the source rows are older.
    """
    _require_site(source)
    hot_table = target.hot(data_type).recover()
    rows_to_sync = source.hot(data_type).read(symbols)
    before = stage(
        hot_table.read().groupBy("symbol").agg(F.count("*").alias("rows_before"))
    )
    hot_table.write(rows_to_sync)

    synced = rows_to_sync.groupBy("symbol").agg(F.count("*").alias("synced_rows"))
    after = (
        hot_table.read()
        .groupBy("symbol")
        .agg(F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
    )
    report = (
        after.join(before, "symbol", "left").join(synced, "symbol", "left").fillna(0)
    )
    return stage(
        report.select(
            "symbol", "rows_before", "synced_rows", "first_time", "last_time"
        ),
        result=True,
    )


def _get_symbol_totals(store: Table, symbols: Collection[str] | None) -> DataFrame:
    partitions = filter_by_symbols(store.inventory(), symbols)
    return partitions.groupBy("symbol").agg(
        F.sum("rows").alias("target_rows"), F.max("last_time").alias("latest_time")
    )


def _require_site(source: Site) -> None:
    """Raise if the source site doesn't exist, so a mistyped path isn't mistaken for a site with no new data."""
    if not source.folder.exists():
        raise ValueError(f"There is no site at {source.folder.path}")

"""Jobs that load trades and order books into a site's stores."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tapelake.folders import cache_in_scope, stage, staging_scope
from tapelake.functions.numbers import zero_if_null
from tapelake.jobs.hot import HOT_ROWS, refresh_hot
from tapelake.operators.books import build_books, nest_levels
from tapelake.operators.cursors import (
    after_id,
    summarize_book_batch,
    summarize_trade_batch,
)
from tapelake.operators.ticks import TickSizes
from tapelake.operators.versions import deduplicate_keep_last, standing, union_all
from tapelake.schemas import (
    BOOK_LEVELS,
    BOOKS,
    FAILED,
    MALFORMED,
    TRADE_COLUMNS,
    TRADE_KEY,
    TRADES,
)
from tapelake.sources.depth import (
    decode_snapshots,
    rejected_snapshots,
    usable_with_ticks,
)
from tapelake.sources.pages import decode_pages, fetched_trades, rejected_pages
from tapelake.sources.site import Site
from tapelake.sources.tables import StagedMerge, Table
from tapelake.sources.uploads import readable_rows, unreadable_rows


def to_storage_format(log: DataFrame, data_type: str) -> DataFrame:
    """Return the current version of each row in a write log, in the site's storage format."""
    return standing(nest_levels(log) if data_type == BOOKS else log, data_type)


def load_write_log(site: Site, data_type: str, log: DataFrame) -> Table:
    """Load a write log into a store, dropping superseded rows, and return the store."""
    store = site.store(data_type)
    writes = nest_levels(log) if data_type == BOOKS else log
    if store.folder.exists():
        store.merge(writes, version=["write_seq"])
    else:
        store.write(writes, version=["write_seq"])
    return store


def ingest_pages(site: Site, pages: DataFrame) -> DataFrame:
    """Decode and cache pages, write invalid ones to the rejects table, and return all decoded pages."""
    decoded = cache_in_scope(decode_pages(pages))
    site.rejects("pages").add(rejected_pages(decoded))
    return decoded


def ingest_snapshots(
    site: Site, snapshots: DataFrame, *, for_books: bool = True
) -> DataFrame:
    """Decode and cache snapshots, write invalid ones to the rejects table, and return all decoded snapshots.

    With ``for_books``, well-formed snapshots that can't be converted to order books are also rejected.
    """
    decoded = cache_in_scope(decode_snapshots(snapshots))
    rejects = rejected_snapshots(decoded)
    site.rejects("snapshots").add(
        rejects if for_books else rejects.filter(col("problem").isin(FAILED, MALFORMED))
    )
    return decoded


@staging_scope()
def update_trades(
    site: Site,
    pages: DataFrame,
    *,
    symbols: Collection[str] | None = None,
    max_trades: int | None = None,
    hot_rows: int | None = HOT_ROWS,
) -> DataFrame:
    """Load up to ``max_trades`` trades per symbol above its highest stored id, and return a per-symbol report.

    Cursors are derived only from stored rows, so a failed load never advances them. Earlier gaps are left to the
    backfill jobs. Only partitions that receive rows or supply hot rows are read. Set ``hot_rows`` to None to skip
    refreshing the hot table.
    """
    if max_trades is not None and max_trades < 1:
        raise ValueError(f"The cap per symbol must be positive, got {max_trades}")
    store = site.store(TRADES).recover()
    decoded = ingest_pages(
        site,
        pages if symbols is None else pages.filter(col("symbol").isin(list(symbols))),
    )
    cursor_aggs = F.max("last_id").alias("cursor_id"), F.sum("rows").alias(
        "rows_before"
    )
    cursors = stage(store.inventory().groupBy("symbol").agg(*cursor_aggs))
    new_trades = cache_in_scope(after_id(fetched_trades(decoded), cursors, max_trades))
    store.merge(new_trades, across_days=False)
    if hot_rows:
        refresh_hot(store, site.hot(TRADES), decoded, hot_rows)

    rejected_count = count_distinct(when(col("problem").isNotNull(), col("page_id")))
    summary = summarize_trade_batch(
        new_trades,
        decoded.groupBy("symbol").agg(rejected_count.alias("rejected_pages")),
    )
    stored_rows = (zero_if_null("rows_before") + col("new_rows")).alias("stored_rows")
    report = summary.join(cursors, "symbol", "left").select(
        "symbol",
        "cursor_id",
        "new_rows",
        "start_time",
        "end_time",
        stored_rows,
        "rejected_pages",
    )
    return stage(report, result=True)


@staging_scope()
def update_books(
    site: Site,
    snapshots: DataFrame,
    *,
    tick_sizes: TickSizes = None,
    levels: int = BOOK_LEVELS,
    hot_rows: int | None = HOT_ROWS,
) -> DataFrame:
    """Upsert order books built from raw depth snapshots, refresh the hot table, and return a per-symbol report."""
    store = site.store(BOOKS).recover()
    books = cache_in_scope(
        build_books(
            usable_with_ticks(ingest_snapshots(site, snapshots), tick_sizes),
            "ticks",
            levels,
        )
    )
    replaced = stage(
        store.matching(books).groupBy("symbol").agg(count("*").alias("replaced_rows"))
    )
    store.merge(books)
    if hot_rows:
        refresh_hot(store, site.hot(BOOKS), books, hot_rows)

    stored = store.inventory().groupBy("symbol").agg(F.sum("rows").alias("stored_rows"))
    report = (
        summarize_book_batch(books)
        .join(replaced, "symbol", "left")
        .join(stored, "symbol", "left")
    )
    return stage(report.fillna(0, ["replaced_rows", "stored_rows"]), result=True)


@staging_scope()
def upsert_trades(site: Site, uploads: DataFrame, *, keyed: bool = True) -> DataFrame:
    """Cast an untyped batch, reject unparseable rows and upsert the rest, keeping the highest ``upload_seq`` per key.

    Returns all stored rows with an ``origin`` column: inserted, replaced or kept. If ``keyed`` is False, rows are
    appended as the latest writes and ``origin`` is omitted; compaction removes superseded rows later.
    """
    store = site.store(TRADES).recover()
    valid_rows = readable_rows(uploads).select("upload_seq", *TRADE_COLUMNS)
    site.rejects("uploads").add(unreadable_rows(uploads), unique=True)
    if not keyed:
        max_write_seq = store.read().agg(zero_if_null(F.max("write_seq"))).first()[0]
        min_upload_seq = uploads.agg(zero_if_null(F.min("upload_seq"))).first()[0]
        store.append(
            valid_rows.withColumn(
                "write_seq", col("upload_seq") - min_upload_seq + max_write_seq + 1
            )
        )
        return store.read().select(*TRADE_COLUMNS)

    key_cols = list(TRADE_KEY)
    batch = cache_in_scope(deduplicate_keep_last(valid_rows, key_cols, ["upload_seq"]))

    def stage_origins(merge: StagedMerge) -> tuple[DataFrame, Column]:
        origin = (
            when(col("is_stored"), "replaced").otherwise("inserted").alias("origin")
        )
        return stage(merge.arrivals.select(*key_cols, origin), result=True), col(
            "stored_at"
        ).eqNullSafe(merge.stored_at)

    origins, is_uploaded = store.merge(batch, first=stage_origins)
    stored = store.read()
    labelled = union_all(
        [
            stored.filter(~is_uploaded),
            stored.filter(is_uploaded).join(origins, key_cols, "left"),
        ]
    )
    return labelled.select(*TRADE_COLUMNS, "origin").fillna({"origin": "kept"})


@staging_scope()
def merge_by_day(site: Site, trades: DataFrame) -> DataFrame:
    """Upsert trades into each date partition independently, and return row counts for the affected partitions.

    Trades are only matched within their own partition, so a duplicate stored under another date is not removed.
    """
    store = site.store(TRADES).recover()
    store.require_days()

    def stage_report(merge: StagedMerge) -> DataFrame:
        return stage(_count_daily_rows(store.inventory(), merge.arrivals), result=True)

    return store.merge(cache_in_scope(trades), across_days=False, first=stage_report)


def _count_daily_rows(inventory: DataFrame, batch: DataFrame) -> DataFrame:
    stored_counts = inventory.select("symbol", "date", col("rows").alias("rows_before"))
    replaced_flag = (
        (col("is_stored") & col("date").isNotNull()).cast("int").alias("replaced_rows")
    )
    batch_counts = batch.select(
        "symbol", "date", lit(1).alias("batch_rows"), replaced_flag
    )
    return (
        union_all([stored_counts, batch_counts])
        .groupBy("symbol", col("date").alias("trade_date"))
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("rows_before", "batch_rows", "replaced_rows")
            )
        )
        .filter("batch_rows > 0")
        .withColumn("rows_after", expr("rows_before + batch_rows - replaced_rows"))
    )

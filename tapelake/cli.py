"""The command line: one command per job."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapelake import schemas
from tapelake.jobs import backfill, exchange, loads, maintenance, sync, upkeep
from tapelake.jobs.candles import save_candles
from tapelake.jobs.hot import HOT_ROWS, refresh_hot
from tapelake.operators.validation import filter_valid_trades
from tapelake.plans import available_plans
from tapelake.schemas import BOOK_LEVELS, DATA_TYPES, TRADES
from tapelake.session import build_session
from tapelake.sources.landing import OrderedFeed, read_landing_stream, process_backlog
from tapelake.sources.partitioned import COMPRESSION_SUFFIXES
from tapelake.sources.site import Site
from tapelake.sources.tables import UnfinishedChange
from tapelake.sources.uploads import require_columns
from tapelake.streaming.candles import publish_closed_candles
from tapelake.streaming.collection import SERVICE_BOOK_LEVELS, Collection, Retention
from tapelake.streaming.first_seen import emit_trades_once
from tapelake.streaming.prices import publish_latest_prices

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_PUBLISHERS = {
    "trades": emit_trades_once,
    "prices": publish_latest_prices,
    "candles": publish_closed_candles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its report."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        report = arguments.command(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except (ValueError, UnfinishedChange) as error:
        parser.error(str(error))
    if report is not None and arguments.output:
        report.write.parquet(arguments.output)
    elif report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=40)


def run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made plan over a folder of input tables."""
    return available_plans()[arguments.plan](spark, arguments.data_dir)


def load_log(spark: SparkSession, arguments: Arguments) -> None:
    """Fill a store from a write log."""
    schema = schemas.TRADE_LOG if arguments.data_type == TRADES else schemas.BOOK_LOG
    loads.load_write_log(
        _build_site(spark, arguments),
        arguments.data_type,
        _read_validated(spark, arguments.log, schema),
    )


def update_trades(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store the trades of fetched pages that lie beyond each symbol's cursor."""
    pages = _read_validated(spark, arguments.pages, schemas.TRADE_PAGE)
    site = _build_site(spark, arguments)
    return loads.update_trades(
        site, pages, symbols=arguments.symbols, max_trades=arguments.max_trades
    )


def update_books(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Build book rows from fetched depth snapshots and store them."""
    snapshots = _read_validated(spark, arguments.snapshots, schemas.DEPTH_SNAPSHOT)
    site = _build_site(spark, arguments)
    return loads.update_books(
        site,
        snapshots,
        tick_sizes=_read_tick_sizes(spark, arguments),
        levels=arguments.levels,
    )


def upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Merge an untyped batch of trades into the store."""
    loads.upsert_trades(
        _build_site(spark, arguments),
        spark.read.parquet(arguments.uploads),
        keyed=not arguments.append,
    )


def backfill_ranges(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store the fetched trades of the requested time ranges."""
    pages = _read_validated(spark, arguments.pages, schemas.TRADE_PAGE)
    requests = _read_validated(spark, arguments.requests, schemas.BACKFILL_REQUEST)
    return backfill.backfill_ranges(_build_site(spark, arguments), pages, requests)


def repair_gaps(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fill the store's id gaps from fetched pages."""
    return backfill.repair_gaps(
        _build_site(spark, arguments),
        _read_validated(spark, arguments.pages, schemas.TRADE_PAGE),
    )


def plan_backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Plan the fewest page requests for the id gaps that the exchange can still fill, and list the lost ones."""
    options = {"history_days": arguments.history_days, "page_size": arguments.page_size}
    pages = _read_validated(spark, arguments.pages, schemas.TRADE_PAGE)
    as_of = arguments.as_of or datetime.now(UTC)
    return backfill.plan_backfill(
        _build_site(spark, arguments), pages, as_of=as_of, **options
    ).orderBy("symbol", "position")


def import_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Import a folder of per-symbol and per-day Parquet files."""
    exchange.import_archive_folder(
        _build_site(spark, arguments), arguments.data_type, arguments.folder
    )


def export_hot(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the hot rows as JSON envelopes."""
    return exchange.export_hot(
        _build_site(spark, arguments), arguments.data_type, arguments.destination
    ).drop("body")


def sync_from(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Bring the site's store, or its hot rows, up to date with another site."""
    source = Site(spark, arguments.source)
    target = _build_site(spark, arguments)
    if arguments.hot:
        return sync.sync_hot(
            source, target, arguments.data_type, symbols=arguments.symbols
        )
    options = {"symbols": arguments.symbols, "inclusive": arguments.inclusive}
    return sync.sync_store(source, target, arguments.data_type, **options)


def hot(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh both hot tables from the stores."""
    site = _build_site(spark, arguments)
    for data_type in DATA_TYPES:
        refresh_hot(site.store(data_type), site.hot(data_type), size=arguments.rows)


def candles(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Save the candles of all valid stored trades."""
    site = _build_site(spark, arguments)
    return save_candles(
        site, filter_valid_trades(site.store(TRADES).read()), arguments.timeframe
    )


def expire(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Take old days out of both stores, and print the folders that can now be deleted."""
    site = _build_site(spark, arguments)
    report = maintenance.expire_days(
        site, arguments.as_of or datetime.now(UTC), arguments.keep_days
    )
    _print_expired_folders(site)
    return report.filter("expired")


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite both stores without superseded rows and small files."""
    maintenance.compact(_build_site(spark, arguments))


def maintain(spark: SparkSession, arguments: Arguments) -> None:
    """Load, correct, expire, backfill and compact the trade store, and print the folders that can now be deleted."""
    site = _build_site(spark, arguments)
    upkeep.maintain_trades(
        site,
        _read_validated(spark, arguments.pages, schemas.TRADE_PAGE),
        spark.read.parquet(arguments.uploads),
        _read_validated(spark, arguments.requests, schemas.BACKFILL_REQUEST),
        as_of=arguments.as_of or datetime.now(UTC),
        keep_days=arguments.keep_days,
    )
    _print_expired_folders(site)


def recover(spark: SparkSession, arguments: Arguments) -> None:
    """Finish what a stopped job had begun in the stores and hot tables. No other job may be writing to them."""
    site = _build_site(spark, arguments)
    for data_type in DATA_TYPES:
        site.store(data_type).recover()
        site.hot(data_type).recover()


def columns(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Name each symbol's stored columns, with the number of rows that fill them."""
    return maintenance.table_columns(_build_site(spark, arguments)).orderBy(
        "data_type", "symbol", "column_name"
    )


def stats(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Report rows, time range, files and size per symbol."""
    return maintenance.table_stats(_build_site(spark, arguments)).orderBy(
        "data_type", "symbol"
    )


def collect(spark: SparkSession, arguments: Arguments) -> None:
    """Run both feeds over the folders in which pages and snapshots land."""
    with Collection.start(
        _build_site(spark, arguments),
        read_landing_stream(
            spark, arguments.pages, schemas.TRADE_PAGE, arguments.files_per_batch
        ),
        read_landing_stream(
            spark,
            arguments.snapshots,
            schemas.DEPTH_SNAPSHOT,
            arguments.files_per_batch,
        ),
        tick_sizes=_read_tick_sizes(spark, arguments),
        levels=arguments.levels,
        retention=(
            None if arguments.keep_days is None else Retention(arguments.keep_days)
        ),
        every=arguments.every,
    ) as collection:
        collection.wait(arguments.hours * 3600)


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Work off the landed pages in page order into one of the site's live tables, from where the last call ended."""
    site = _build_site(spark, arguments)
    pages = OrderedFeed(
        arguments.pages,
        schemas.TRADE_PAGE,
        "page_id",
        site.feed_folder(arguments.table),
    )
    process_backlog(partial(_PUBLISHERS[arguments.table], site), pages)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapelake", description="Exchange trades and order books on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--output",
            help="new folder to save the report in, instead of showing its first rows",
        )
        for positional in positionals:
            options.add_argument(
                positional, choices=DATA_TYPES if positional == "data_type" else None
            )
        if "site" in positionals:
            options.add_argument(
                "--compression", choices=COMPRESSION_SUFFIXES, default="snappy"
            )
            options.add_argument(
                "--by-symbol",
                action="store_true",
                help="don't split a new store by day",
            )
        return options

    options = add(run)
    options.add_argument(
        "plan", choices=available_plans(), metavar="plan", help="one of %(choices)s"
    )
    options.add_argument("data_dir")

    add(load_log, "site", "data_type", "log")
    add(import_archive, "site", "data_type", "folder")
    add(backfill_ranges, "site", "pages", "requests")
    add(repair_gaps, "site", "pages")
    add(export_hot, "site", "data_type", "destination")
    add(compact, "site")
    add(recover, "site")
    add(columns, "site")
    add(stats, "site")
    add(upsert, "site", "uploads").add_argument(
        "--append", action="store_true", help="add rows without matching keys"
    )
    add(hot, "site").add_argument("--rows", type=int, default=HOT_ROWS)
    add(candles, "site").add_argument("--timeframe", default="1h")
    add(publish, "site", "pages").add_argument("table", choices=_PUBLISHERS)

    options = add(plan_backfill, "site", "pages")
    options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="UTC time to count back from; now by default",
    )
    options.add_argument("--history-days", type=int, default=backfill.HISTORY_DAYS)
    options.add_argument("--page-size", type=int, default=backfill.PAGE_SIZE)

    options = add(update_trades, "site", "pages")
    options.add_argument("--symbols", nargs="+")
    options.add_argument(
        "--max-trades", type=int, help="most trades to store per symbol"
    )

    options = add(update_books, "site", "snapshots")
    options.add_argument("--tick-config", help="Parquet table of symbol and tick_sizes")
    options.add_argument("--levels", type=int, default=BOOK_LEVELS)

    options = add(sync_from, "site", "data_type", "source")
    options.add_argument("--symbols", nargs="+")
    options.add_argument("--hot", action="store_true", help="copy only the hot rows")
    options.add_argument(
        "--inclusive",
        action="store_true",
        help="copy the rows at the cursor's time again",
    )

    for options in add(expire, "site"), add(
        maintain, "site", "pages", "uploads", "requests"
    ):
        options.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="UTC time to count back from; now by default",
        )
        options.add_argument(
            "--keep-days", type=int, default=maintenance.RETENTION_DAYS
        )

    options = add(collect, "site", "pages", "snapshots")
    options.add_argument("--tick-config", help="Parquet table of symbol and tick_sizes")
    options.add_argument("--levels", type=int, default=SERVICE_BOOK_LEVELS)
    options.add_argument("--keep-days", type=int, help="days to retain; all by default")
    options.add_argument(
        "--every",
        help='pace such as "30 seconds"; without it, stop when all that has landed is done',
    )
    options.add_argument(
        "--hours", type=float, default=float("inf"), help="stop after this long"
    )
    options.add_argument("--files-per-batch", type=int)
    return parser


def _build_site(spark: SparkSession, arguments: Arguments) -> Site:
    return Site(
        spark,
        arguments.site,
        daily=not arguments.by_symbol,
        compression=arguments.compression,
    )


def _print_expired_folders(site: Site) -> None:
    for data_type in DATA_TYPES:
        for folder in site.store(data_type).expired_folders().values():
            print(folder.path)


def _read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A declared schema alone would read the wrong table as nulls. Only a book's levels may be absent."""
    require_columns(
        spark.read.parquet(path),
        [name for name in schema.names if name not in schemas.level_columns()],
    )
    return spark.read.schema(schema).parquet(path)


def _read_tick_sizes(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    return (
        _read_validated(spark, arguments.tick_config, schemas.TICK_CONFIG)
        if arguments.tick_config
        else None
    )

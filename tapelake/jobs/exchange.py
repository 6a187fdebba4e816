"""Import and export jobs for a site, covering legacy store archives and JSON envelopes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapelake.folders import Location, as_folder, cache_in_scope, stage, staging_scope
from tapelake.operators.books import nest_levels, flatten_levels
from tapelake.operators.requests import BOOK_READS, CANDLE_READS, TRADE_READS
from tapelake.operators.slicing import at_tick
from tapelake.operators.versions import deduplicate_keep_last
from tapelake.schemas import (
    BOOKS,
    CANDLE,
    KEYS,
    NESTED_BOOK,
    ORDERS,
    TRADE,
    TRADE_COLUMNS,
    TRADES,
    WIDE_BOOK,
)
from tapelake.sources.archive import (
    FILES_PER_WAVE,
    is_history_file,
    read_archive_files,
    with_microsecond_time,
)
from tapelake.sources.envelopes import (
    CANDLES,
    decode_envelopes,
    describe_envelopes,
    encode_envelopes,
    explode_envelope_records,
    rejected_responses,
)
from tapelake.sources.ledgers import AppendOnlyTable
from tapelake.sources.site import Site
from tapelake.sources.tables import Table

# The exchange timestamps trades in milliseconds; the collector timestamps order books in microseconds.
_TIME_DIGITS = {TRADES: 3, BOOKS: 6}
_RECORD_SCHEMAS = {TRADES: TRADE, BOOKS: WIDE_BOOK, CANDLES: CANDLE}


@staging_scope()
def import_archive_rows(
    site: Site,
    data_type: str,
    archived: DataFrame,
    arrival: Sequence[str] = ("row_seq",),
) -> Table:
    """Upsert rows from an archive's history files, keeping the last arrival per key, and return the store."""
    df = with_microsecond_time(archived.filter(is_history_file()))
    store = site.store(data_type)
    store.merge(
        cache_in_scope(
            deduplicate_keep_last(
                nest_levels(df) if data_type == BOOKS else df, KEYS[data_type], arrival
            )
        )
    )
    return store


@staging_scope()
def import_archive_folder(
    site: Site, data_type: str, folder: str, files_per_wave: int = FILES_PER_WAVE
) -> Table:
    """Import a folder of ``SYMBOL.parquet`` and ``SYMBOL_YYYYMMDD.parquet`` files with last-write-wins semantics.

    Each batch of files is merged before the next is read, so working space is bounded regardless of archive size.
    """
    for batch_df in read_archive_files(
        site.spark, folder, _RECORD_SCHEMAS[data_type], files_per_wave
    ):
        import_archive_rows(
            site, data_type, batch_df, ["file_seq", "file_name", "row_seq"]
        )
    return site.store(data_type)


def export_trades(
    trades: DataFrame, destination: Location, limit: int = TRADE_READS.default_limit
) -> DataFrame:
    """Export each symbol's latest trades as one JSON envelope. ``destination`` must not already exist."""
    df = trades.select(*TRADE_COLUMNS)
    envelopes = encode_envelopes(
        df, ORDERS[TRADES], limit, zero_fill=True, time_digits=_TIME_DIGITS[TRADES]
    )
    return _write_envelopes(envelopes, destination)


def export_books(
    wide_books: DataFrame,
    destination: Location,
    tick_size: float | None = None,
    limit: int = BOOK_READS.default_limit,
) -> DataFrame:
    """Export order book rows as in ``export_trades``, optionally filtered by tick size."""
    envelopes = encode_envelopes(
        at_tick(wide_books, tick_size),
        ORDERS[BOOKS],
        limit,
        zero_fill=True,
        time_digits=_TIME_DIGITS[BOOKS],
        tick_size=lit(tick_size).cast("double"),
    )
    return _write_envelopes(envelopes, destination)


def export_candles(
    candles: DataFrame,
    destination: Location,
    timeframe: str,
    limit: int = CANDLE_READS.default_limit,
) -> DataFrame:
    """Export candles as in ``export_trades``. Empty candles keep null prices, since 0 would look like a real price."""
    envelopes = encode_envelopes(
        candles, ["ts"], limit, zero_fill=False, time_digits=3, timeframe=lit(timeframe)
    )
    return _write_envelopes(envelopes, destination)


def export_hot(site: Site, data_type: str, destination: Location) -> DataFrame:
    """Export the entire hot table as in ``export_trades``, using multiple envelopes per symbol if needed."""
    hot_df = site.hot(data_type).read()
    envelopes = encode_envelopes(
        (
            flatten_levels(hot_df.select(NESTED_BOOK.names))
            if data_type == BOOKS
            else hot_df.select(*TRADE_COLUMNS)
        ),
        ORDERS[data_type],
        None,
        zero_fill=True,
        time_digits=_TIME_DIGITS[data_type],
        data_type=lit(data_type),
    )
    return _write_envelopes(envelopes, destination)


def get_imported_records(site: Site, kind: str) -> AppendOnlyTable:
    """Return the table of imported ``trades``, ``orderbook`` or ``ohlcv`` records.

    The records are zero-filled, so they are kept separate from the stores.
    """
    return AppendOnlyTable(site.folder / "received" / kind, ["response_id", "position"])


def import_envelopes(site: Site, responses: DataFrame) -> DataFrame:
    """Load valid responses into one typed table per kind, reject invalid ones, and return all decoded responses."""
    decoded_df = stage(decode_envelopes(responses.dropDuplicates(["response_id"])))
    site.rejects("responses").add(rejected_responses(decoded_df), unique=True)
    for kind, schema in _RECORD_SCHEMAS.items():
        records = explode_envelope_records(
            decoded_df.filter(col("kind") == kind), schema.names
        )
        header_cols = ["timeframe"] if kind == CANDLES else []
        get_imported_records(site, kind).add(
            records.select("response_id", "position", *header_cols, *schema.names),
            unique=True,
        )
    return decoded_df


def _write_envelopes(envelopes: DataFrame, destination: Location) -> DataFrame:
    spark = envelopes.sparkSession
    path = as_folder(spark, destination).path
    envelopes.write.json(path, ignoreNullFields=False)
    return describe_envelopes(spark.read.text(path).toDF("body"))

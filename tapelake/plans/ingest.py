"""Parse raw API responses, uploads and archives into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapelake.functions.time import utc_date
from tapelake.jobs.exchange import import_archive_rows, import_envelopes
from tapelake.jobs.loads import ingest_pages, ingest_snapshots
from tapelake.jobs.quarantine import validate_and_route_uploads
from tapelake.operators.versions import deduplicate_keep_last, union_labelled
from tapelake.schemas import OHLCV, TRADE_COLUMNS, TRADE_KEY, TRADES
from tapelake.sources.archive import is_data_file, with_microsecond_time
from tapelake.sources.dataset import Dataset
from tapelake.sources.depth import explode_depth_levels
from tapelake.sources.envelopes import explode_envelope_records
from tapelake.sources.pages import ARRIVAL_ORDER, decode_pages, extract_page_trades
from tapelake.sources.site import Site


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid pages into typed trades, each with its source page ID and position."""
    decoded_df = ingest_pages(
        Site.scratch(spark), Dataset(spark, data_dir).pages(distinct=True)
    )
    return extract_page_trades(decoded_df).select(
        "page_id", col("page_position").alias("position"), *TRADE_COLUMNS
    )


def ingest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid depth snapshots into one numeric row per price level."""
    snapshots_df = Dataset(spark, data_dir).snapshots(distinct=True)
    return explode_depth_levels(
        ingest_snapshots(Site.scratch(spark), snapshots_df, for_books=False)
    )


def enforce_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast uploads to the trade schema and list each row's unparseable fields. With ``strict``, fail if any exist."""
    return validate_and_route_uploads(
        Site.scratch(spark), Dataset(spark, data_dir).uploads(), strict=strict
    )


def import_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy history files into a date-partitioned trade store and return its rows."""
    store = import_archive_rows(
        Site.scratch(spark), TRADES, Dataset(spark, data_dir).table("archive_trades")
    )
    return store.read().select(
        *TRADE_COLUMNS, utc_date("ts").alias("trade_date"), "file_name"
    )


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import another site's JSON envelopes and return the main fields of each record."""
    decoded_df = import_envelopes(
        Site.scratch(spark), Dataset(spark, data_dir).table("api_responses")
    )
    trade_fields = ["agg_trade_id", "price", "quantity", "is_buyer_maker"]
    book_fields = [
        "tick_size",
        "best_bid",
        "best_ask",
        "bid_cum_usd_5",
        "ask_cum_usd_5",
    ]
    return explode_envelope_records(
        decoded_df, [*trade_fields, *book_fields, *OHLCV]
    ).drop("timeframe")


def union_trade_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate trades from all sources, preferring fetched pages, then the store, then the archive."""
    dataset = Dataset(spark, data_dir)
    sources = {
        "archive": with_microsecond_time(
            dataset.table("archive_trades").filter(is_data_file())
        ),
        "store": dataset.table("trades"),
        "pages": extract_page_trades(decode_pages(dataset.pages())),
    }
    # Each source's sequence columns are null in rows from other sources, so this ordering also sets source precedence.
    deduplicated_df = deduplicate_keep_last(
        union_labelled("source_name", sources),
        TRADE_KEY,
        [*ARRIVAL_ORDER, "write_seq", "row_seq"],
    )
    return deduplicated_df.select(*TRADE_COLUMNS, "source_name", "file_name", "page_id")

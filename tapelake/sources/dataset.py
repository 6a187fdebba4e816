"""A folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapelake import schemas
from tapelake.operators.books import nest_levels, quotes
from tapelake.operators.validation import filter_valid_trades
from tapelake.operators.versions import standing
from tapelake.schemas import BOOKS, TRADES
from tapelake.sources.depth import (
    decode_snapshots,
    estimate_level_count,
    usable_snapshots,
    usable_with_ticks,
)
from tapelake.sources.landing import BYTES_PER_BATCH, OrderedFeed
from tapelake.sources.pages import decode_pages, fetched_trades
from tapelake.sources.site import Site

SCHEMAS = {
    "trades": schemas.TRADE_LOG,
    "order_books": schemas.BOOK_LOG,
    "replica_trades": schemas.TRADE_LOG,
    "replica_books": schemas.BOOK_LOG,
    "trade_pages": schemas.TRADE_PAGE,
    "depth_snapshots": schemas.DEPTH_SNAPSHOT,
    "api_responses": schemas.API_RESPONSE,
    "archive_trades": schemas.ARCHIVE_TRADE,
    "tick_config": schemas.TICK_CONFIG,
    "backfill_requests": schemas.BACKFILL_REQUEST,
    "read_requests": schemas.READ_REQUEST,
}

_RESPONSE_IDS = {"trade_pages": "page_id", "depth_snapshots": "snapshot_id"}


@dataclass(frozen=True)
class Dataset:
    """Reads input tables with their declared schemas and provides the derived views that most jobs use."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(
        self, name: str, site: Site, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> OrderedFeed:
        """Return a table as a site's streaming feed, ordered by its first column regardless of file timestamps."""
        schema = SCHEMAS[name]
        return OrderedFeed(
            self.path(name),
            schema,
            schema.names[0],
            site.feed_folder(name),
            bytes_per_batch,
        )

    def pages(self, *, distinct: bool = False) -> DataFrame:
        """Return raw trade responses, deduplicated by page ID if ``distinct`` is set."""
        return self._responses("trade_pages", distinct)

    def snapshots(self, *, distinct: bool = False) -> DataFrame:
        """Return raw depth responses, deduplicated by snapshot ID if ``distinct`` is set."""
        return self._responses("depth_snapshots", distinct)

    def uploads(self) -> DataFrame:
        """Read raw uploads without a declared schema, so that missing columns can be detected."""
        return self.spark.read.parquet(self.path("trade_uploads"))

    def fetched_trades(self) -> DataFrame:
        """Return trades from all valid pages, keeping the most recently received version of each."""
        return fetched_trades(decode_pages(self.pages()))

    def usable_snapshots(self) -> DataFrame:
        """Return the snapshots used to build order books."""
        snapshots_df = self.snapshots()
        return usable_snapshots(
            decode_snapshots(snapshots_df), estimate_level_count(snapshots_df)
        )

    def usable_with_ticks(self) -> DataFrame:
        """Return usable snapshots with their configured ``ticks``, repartitioned for price bucketing."""
        snapshots_df = self.snapshots()
        return usable_with_ticks(
            decode_snapshots(snapshots_df), self.table("tick_config"), raw=snapshots_df
        )

    def logs(self) -> dict[str, DataFrame]:
        """Return the primary site's write logs, keyed by data type."""
        return {TRADES: self.table("trades"), BOOKS: self.table("order_books")}

    def replica_logs(self) -> dict[str, DataFrame]:
        """Return the replica site's write logs, keyed by data type."""
        return {
            TRADES: self.table("replica_trades"),
            BOOKS: self.table("replica_books"),
        }

    def current_trades(self) -> DataFrame:
        """Return the latest version of each trade, including invalid ones."""
        return standing(self.table("trades"), TRADES)

    def clean_trades(self) -> DataFrame:
        """Return current trades that pass validation. A trade is excluded if its latest version is invalid."""
        return filter_valid_trades(self.current_trades())

    def current_books(self) -> DataFrame:
        """Return the latest version of each order book row, in wide format."""
        return standing(self.table("order_books"), BOOKS)

    def nested_books(self) -> DataFrame:
        """Return the latest version of each order book row, with its levels nested in arrays."""
        return standing(nest_levels(self.table("order_books")), BOOKS)

    def quotes(self) -> DataFrame:
        """Return one uncrossed order book row per symbol and snapshot time."""
        return quotes(self.table("order_books"))

    def _responses(self, name: str, distinct: bool) -> DataFrame:
        df = self.table(name)
        return df.dropDuplicates([_RESPONSE_IDS[name]]) if distinct else df

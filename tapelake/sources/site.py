"""A site groups all tables of one deployment under a single root location."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tapelake.folders import Folder, Location, as_folder, scratch_folder
from tapelake.schemas import DATA_TYPES, TRADE_COLUMNS
from tapelake.sources import layouts
from tapelake.sources.ledgers import AppendOnlyTable
from tapelake.sources.tables import Table

_REJECT_KEYS = {
    "pages": ["page_id"],
    "snapshots": ["snapshot_id"],
    "responses": ["response_id"],
    # ``upload_seq`` restarts with each upload batch, so it is not unique on its own.
    "uploads": ["upload_seq", *TRADE_COLUMNS],
}


class Site:
    """Entry point to the stores, hot tables, candles and rejected records at a path or URI.

    ``daily`` controls how a new store is partitioned; an existing store keeps its layout. Date partitions enable
    retention and the cheapest time-range reads. Without them, thinly traded symbols need far fewer files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        *,
        daily: bool = True,
        compression: str = "snappy",
    ):
        self.spark = spark
        self.folder = as_folder(spark, location)
        self.daily = daily
        self.compression = compression

    @classmethod
    def scratch(
        cls, spark: SparkSession, *, daily: bool = True, compression: str = "snappy"
    ) -> Site:
        """Create an empty site in the cluster's shared scratch folder."""
        return cls(
            spark, scratch_folder(spark, "site"), daily=daily, compression=compression
        )

    def table(self, name: str, layout: layouts.Layout) -> Table:
        """Return the table with the given name and layout."""
        return Table(self.folder / name, layout, self.compression)

    def store(self, data_type: str) -> Table:
        """Return the table holding the full history of trades or books."""
        folder = self.folder / _validate_data_type(data_type)
        daily = (
            not folder.holds("symbol_block=*") if self.daily else folder.holds("date=*")
        )
        return self.table(
            data_type, (layouts.DAILY if daily else layouts.BY_SYMBOL)[data_type]
        )

    def hot(self, data_type: str) -> Table:
        """Return the table of each symbol's latest rows, stored separately from the history for fast reads."""
        return self.table(
            f"hot/{_validate_data_type(data_type)}", layouts.HOT[data_type]
        )

    def candles(self, timeframe: str) -> Table:
        """Return the candle table for a timeframe."""
        return self.table(
            f"candles/timeframe={timeframe}", layouts.candle_layout(timeframe)
        )

    def open_gaps(self, scope: str) -> Table:
        """Return the table of trade ID gaps for a scope: ``store``, ``feed`` (live data past the store) or ``lost``."""
        return self.table(f"open_gaps/{scope}", layouts.ID_GAPS)

    def backfill_plan(self) -> Table:
        """Return the table of page requests needed to backfill the gaps that can still be fetched."""
        return self.table("backfill_plan", layouts.PAGE_REQUESTS)

    def feed_folder(self, name: str) -> Folder:
        """Return the folder where an ordered feed stores its data and checkpoint."""
        return self.folder / "feeds" / name

    def rejects(self, input_type: str) -> AppendOnlyTable:
        """Return the table of rejected ``pages``, ``snapshots``, ``uploads`` or ``responses``."""
        return AppendOnlyTable(
            self.folder / "rejects" / input_type, _REJECT_KEYS[input_type]
        )


def _validate_data_type(data_type: str) -> str:
    if data_type not in DATA_TYPES:
        raise ValueError(
            f"The data type must be one of {', '.join(DATA_TYPES)}, not {data_type!r}"
        )
    return data_type

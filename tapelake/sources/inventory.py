"""Per-partition statistics for a store, so incremental jobs can avoid scanning the full history.

Join against them to get cursors, row counts, partitions newer than a cursor, and partitions that may contain a key.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType

from tapelake.folders import Folder
from tapelake.schemas import LONG, STRING, TIME, struct
from tapelake.sources.partitioned import (
    PartitionedFiles,
    list_date_partitions,
    join_on_partitions,
    empty_dataframe,
    make_day_selector,
)

_PARTITION_SCHEMA = struct(date=DateType(), symbol_block=STRING, symbol=STRING)
_RANGES_SCHEMA = struct(first_time=TIME, last_time=TIME, first_id=LONG, last_id=LONG)
_SUMMARY_SCHEMA = struct(
    _PARTITION_SCHEMA,
    struct(rows=LONG, timed_rows=LONG, stored_at=LONG),
    _RANGES_SCHEMA,
)


@dataclass(frozen=True)
class Inventory:
    """Per-partition statistics: ``symbol``, ``rows``, ``timed_rows``, timestamp and ID ranges, and last write time.

    They are derived from the stored rows and partitioned by date. Missing days are computed from data files on read.
    """

    files: PartitionedFiles

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Return the summaries of non-empty partitions for the given days, or for all days by default."""
        selected_days = {
            day for day in self.files.day_folders() if days is None or day in days
        }
        summaries = self._saved(selected_days)
        if missing_days := selected_days - self._saved_days().keys():
            summaries = summaries.unionByName(self._from_files(missing_days))
        summaries = summaries.filter("rows > 0")
        return summaries if self.files.layout.daily else summaries.drop("date")

    def renew(self, df: DataFrame) -> None:
        """Upsert summaries, treating ``df`` as its partitions' full contents. Call ``complete`` before writing ``df``."""
        if self.files.layout.inventoried:
            partitions = df.select(self.files.layout.folder_schema.names).distinct()
            days = (
                {day for (day,) in df.select("date").distinct().collect()}
                if self.files.layout.daily
                else {None}
            )
            self._save(
                self._summarize(df).unionByName(
                    join_on_partitions(self._saved(days), partitions, "left_anti")
                )
            )

    def complete(self, *, anew: bool = False) -> None:
        """Backfill summaries for days that have none, or rebuild all days if ``anew`` is set."""
        pending_days = self.files.day_folders().keys() - (
            () if anew else self._saved_days()
        )
        if self.files.layout.inventoried and pending_days:
            self._save(self._from_files(pending_days))

    @property
    def _folder(self) -> Folder:
        return self.files.folder.sibling("_inventory")

    def _saved_days(self) -> dict[date | None, Folder]:
        return list_date_partitions(self._folder)

    def _saved(self, days: Collection[date | None]) -> DataFrame:
        spark = self._folder.spark
        paths = [
            folder.path for day, folder in self._saved_days().items() if day in days
        ]
        reader = spark.read.schema(_SUMMARY_SCHEMA).option(
            "basePath", self._folder.path
        )
        return (
            reader.parquet(*paths).selectExpr(*_SUMMARY_SCHEMA.names)
            if paths
            else empty_dataframe(spark, _SUMMARY_SCHEMA)
        )

    def _from_files(self, days: Collection[date | None]) -> DataFrame:
        return self._summarize(
            self.files.scan(self.files.paths(make_day_selector(days)))
        )

    def _summarize(self, df: DataFrame) -> DataFrame:
        column_types = {
            "date": "date",
            "ts": "timestamp_ntz",
            "agg_trade_id": "long",
            "stored_at": "long",
        }
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
            if name not in df.columns
        )
        metric_exprs = (
            "count(symbol) AS rows",
            "count(ts) AS timed_rows",
            "max(stored_at) AS stored_at",
        )
        range_exprs = "min(ts) AS first_time", "max(ts) AS last_time"
        range_exprs += "min(agg_trade_id) AS first_id", "max(agg_trade_id) AS last_id"
        grouped = df.selectExpr("*", *null_exprs).groupBy(
            "date", "symbol_block", "symbol"
        )
        return grouped.agg(*map(expr, metric_exprs + range_exprs))

    def _save(self, summaries: DataFrame) -> None:
        writer = summaries.hint("rebalance", "date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder.path, mode="overwrite", partitionBy="date")

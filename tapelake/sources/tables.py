"""Keyed Parquet tables with partition-pruned reads and merges that rewrite only the affected partitions."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from os.path import commonprefix
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
)

from tapelake.folders import Folder, stage, staging_scope
from tapelake.functions.time import (
    TimestampLike,
    as_datetime,
    in_days,
    in_range,
    utc_date,
)
from tapelake.operators.versions import (
    deduplicate_keep_last,
    flag_upsert_rows,
    locate_duplicate_keys,
    union_all,
)
from tapelake.schemas import BOOLEAN, LONG, STRING, struct
from tapelake.sources.inventory import Inventory
from tapelake.sources.layouts import SYMBOL_LABEL_EXPR, Layout, folder_label
from tapelake.sources.ledgers import AppendOnlyTable
from tapelake.sources.partitioned import (
    PARQUET_V2_OPTIONS,
    COMPRESSION_SUFFIXES,
    RUN_KEY,
    PartitionedFiles,
    PartitionSelector,
    everything,
    join_on_partitions,
    empty_dataframe,
    make_day_selector,
    isin_strings,
    small_splits,
)

_WRITE_ORDER = ("stored_at", "write_seq")
_EXPIRY_SCHEMA = "expired_at long, expired_day date"
_STAGED = "_staged"
_COMPLETE = "_COMPLETE"
# This run may not delete data staged by an earlier run, so a marker records that the data has been committed.
_WRITTEN = "_WRITTEN"
_MERGE_FLAGS_SCHEMA = struct(_incoming=BOOLEAN, _matched=BOOLEAN, _dropped=BOOLEAN)

Result = TypeVar("Result")

# A collection of symbols, a DataFrame with a ``symbol`` column, or None for all symbols.
SymbolFilter = Collection[str] | DataFrame | None


class UnfinishedChange(RuntimeError):
    """Raised when a read could miss rows because a write to the table is in progress or was interrupted."""


@dataclass(frozen=True)
class StagedMerge:
    """An uncommitted merge, holding the incoming batch and the existing rows of the partitions it rewrites.

    The rows are readable only until the merge is committed. ``stored_at`` is the write timestamp of the incoming rows.
    """

    rows: DataFrame
    stored_at: int

    @property
    def arrivals(self) -> DataFrame:
        """The incoming rows, with an ``is_stored`` flag for keys that already exist in the table."""
        return (
            self.rows.filter("_incoming")
            .withColumnRenamed("_matched", "is_stored")
            .drop(*_MERGE_FLAGS_SCHEMA.names)
        )

    @property
    def matching(self) -> DataFrame:
        """The existing rows whose key matches an incoming row."""
        return self.rows.filter("_matched AND NOT _incoming").drop(
            *_MERGE_FLAGS_SCHEMA.names
        )


class Table:
    """A single-writer Parquet table partitioned according to a ``Layout``. It reads as empty until first written.

    Spark commits an overwrite one partition at a time, so an interruption could permanently lose rows. To prevent
    this, the new partition contents are staged first, and the next writer replays any incomplete overwrite. Until
    then, reads raise ``UnfinishedChange``.
    """

    def __init__(self, folder: Folder, layout: Layout, compression: str = "snappy"):
        self.folder = folder
        self.layout = layout
        self._files = PartitionedFiles(folder, layout, compression)
        self._inventory = Inventory(self._files)
        self._expiries = AppendOnlyTable(
            folder.sibling("_expiries"), ["expired_at", "expired_day"]
        )
        self._folder_columns = layout.folder_schema.names

    def read(
        self,
        symbols: Collection[str] | None = None,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by symbol and by an inclusive time range."""
        pattern = _build_symbol_glob(symbols)
        expired_days = self.expired_folders()

        def select_partitions(day: date | None) -> str | None:
            return (
                None
                if day in expired_days
                or self.layout.daily
                and not _day_overlaps(day, start, end)
                else pattern
            )

        return (
            self._scan(self._paths(select_partitions))
            .filter(self._condition(symbols, start, end))
            .drop(*self._folder_columns)
        )

    def read_periods(
        self, periods: DataFrame, duration_us: int, after: StagedMerge | None = None
    ) -> DataFrame:
        """Read a superset of each ``symbol``'s rows in the ``duration_us`` microseconds starting at ``ts``.

        Each period must fall within one day. If ``after`` is given, read as if that merge were already committed.
        """
        distinct_aggs = collect_set("symbol"), collect_set(utc_date("ts"))
        symbols, days, start, last_start = periods.agg(
            *distinct_aggs, F.min("ts"), F.max("ts")
        ).first()
        rows = self._scan(
            self._paths(
                make_day_selector(
                    set(days) if self.layout.daily else {None},
                    _build_symbol_glob(symbols),
                )
            )
        )
        if after:
            rows = join_on_partitions(
                rows, stage(self._folders_of(after.rows)), "left_anti"
            ).unionByName(_filter_retained_rows(after.rows))
        end = last_start and last_start + timedelta(microseconds=duration_us - 1)
        return rows.filter(self._condition(symbols, start, end)).drop(
            *self._folder_columns
        )

    def read_folders(self, partitions: DataFrame) -> DataFrame:
        """Read exactly the given partitions. If ``partitions`` is staged and small, Spark prunes all others."""
        return self._in_folders(partitions).select(self.layout.schema.names)

    def read_with_files(self) -> DataFrame:
        """Read all rows along with the ``file_path`` and ``file_size`` of their source file."""
        if not (paths := self._paths()):
            return empty_dataframe(
                self.folder.spark,
                struct(self.layout.schema, file_path=STRING, file_size=LONG),
            )
        rows = self._files.scan(paths).select(
            "*", "_metadata.file_path", "_metadata.file_size"
        )
        return self._retained(rows).drop(*self._folder_columns)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in the batch, regardless of their date partition."""
        key = list(self.layout.key)
        candidates = self.read_folders(
            stage(self._near(batch.withColumns(self.layout.folder_values())))
        )
        return candidates.join(batch.select(key), key, "left_semi").select(
            self.layout.schema.names
        )

    def inventory(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Return statistics for each non-empty partition, optionally limited to ``days``. See ``Inventory``."""
        self._require_finished()
        return self._retained(self._inventory.read(days))

    def days(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> list[date]:
        """Return the sorted, unexpired dates in an optional time range. Empty unless partitioned by date."""
        retained_days = self._files.day_folders().keys() - self.expired_folders().keys()
        return sorted(
            day for day in retained_days if day and _day_overlaps(day, start, end)
        )

    def folders_for(self, batch: DataFrame) -> DataFrame:
        """Return the distinct partitions that the batch's rows belong to."""
        return self._folders_of(batch.withColumns(self.layout.folder_values()))

    def symbols(self) -> set[str]:
        """Collect the table's distinct symbols. The result is bounded by the number of symbols in the market."""
        return {
            row.symbol for row in self.inventory().select("symbol").distinct().collect()
        }

    def write(self, rows: DataFrame, *, version: Sequence[str] = ()) -> None:
        """Overwrite the partitions that the rows belong to. Intended for data that a rerun can reproduce.

        If ``version`` is given, only the highest version of each key is written, and the input is read twice.
        """
        partitioned_rows = (
            self._placed(self._latest(rows, version))
            if version
            else self._files.by_folder(self._placed(rows))
        )
        if self.layout.inventoried and self.folder.exists():
            self._overwrite(partitioned_rows)
        else:
            self._files.save(partitioned_rows)
            self._inventory.complete(anew=True)

    @staging_scope()
    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        if self.folder.exists():
            partitioned_rows = self._placed(rows)
            partitions = stage(self.folders_for(rows))
            self._overwrite(
                self._files.by_folder(
                    self._in_folders(partitions).unionByName(partitioned_rows)
                )
            )
        else:
            self.write(rows)

    def replace(self, rows: DataFrame, symbols: SymbolFilter = None) -> None:
        """Replace all data for the given symbols with ``rows``, or the whole table if ``symbols`` is None."""
        if self.folder.exists():
            self._overwrite(
                self._files.by_folder(self._placed(rows)),
                filter_by_symbols(self.inventory(), symbols),
            )
        else:
            self.write(rows)

    @staging_scope()
    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: DataFrame | None = None,
    ) -> None:
        """Rewrite the given partitions (all by default) with ``transform``, whose output must stay within them."""
        self.recover()
        if not (
            partitions := stage(
                self._folders_of(self.inventory() if partitions is None else partitions)
            )
        ).isEmpty():
            self._overwrite(
                self._files.by_folder(
                    self._files.place(transform(self.read_folders(partitions)))
                ),
                partitions,
            )

    def merge(
        self,
        batch: DataFrame,
        *,
        version: Sequence[str] = (),
        across_days: bool = True,
        first: Callable[[StagedMerge], Result] | None = None,
    ) -> Result | None:
        """Upsert the batch by key, keeping an existing row if it has a higher ``version``.

        The batch's partitions are rewritten. A row whose timestamp has moved to another day is deleted from its old
        partition unless ``across_days`` is False. Date partitions that cannot contain the batch's keys are not listed.

        ``first`` is a pre-commit callback. It receives the staged merge while the table is still unchanged, and its
        result is returned. If it raises, the merge is aborted.

        Without ``version``, the batch must have unique keys. The batch is read several times, so use
        ``cache_in_scope`` if it is expensive to compute.
        """
        stored_at = self.recover()._now()
        incoming = self._files.place(batch.withColumn("stored_at", lit(stored_at)))
        with self._change() as staging_dir:
            self._stage_merge(staging_dir, incoming, version, across_days)
            return (
                first(StagedMerge(self._staged_rows(staging_dir), stored_at))
                if first
                else None
            )

    @staging_scope()
    def compact(self) -> None:
        """Rewrite partitions that have a different codec or duplicate keys, keeping the latest write of each key."""
        suffix = COMPRESSION_SUFFIXES[self._files.compression]
        codec_mismatches = self.folders_for(
            self.recover().read_with_files().filter(~col("file_path").endswith(suffix))
        )
        duplicates = locate_duplicate_keys(
            self._scan(self._paths()), self.layout.key, self._folder_columns
        )
        if not (
            partitions := stage(self._folders_of(duplicates, codec_mismatches))
        ).isEmpty():
            self._overwrite(
                self._latest(self._in_folders(partitions), _WRITE_ORDER), partitions
            )

    def recover(self) -> Table:
        """Replay any interrupted overwrite. Writes do this automatically; call it before reading cursors."""
        for staging_dir in self._unfinished():
            self._write_staged(staging_dir)
        return self

    def expire(self, cutoff_date: date, *, undated: bool = False) -> None:
        """Permanently expire the existing rows before ``cutoff_date`` and, if ``undated``, those with no timestamp.

        Expired dates are recorded in a tombstone table that reads are anti-joined against. Their rows disappear
        immediately, while rows written to those dates later are visible. Directories are deleted only if this run
        created the table's location. Otherwise they are left to storage cleanup and listed by ``expired_folders``.
        """
        self.require_days()
        retained_days = (
            self.recover()._files.day_folders().keys() - self.expired_folders().keys()
        )
        if days := [
            day for day in retained_days if (day < cutoff_date if day else undated)
        ]:
            expiry_columns = lit(self._now()), explode(lit(days).cast("array<date>"))
            self._expiries.add(
                self.folder.spark.range(1)
                .select(*expiry_columns)
                .toDF(*self._expiries.key)
            )
            if self.folder.made_here:
                for folder in self.expired_folders().values():
                    folder.remove()

    def expired_folders(self) -> dict[date | None, Folder]:
        """Return the directories that still exist but contain only expired data, keyed by date."""
        if not self._expiries.folder.exists():
            return {}
        days = self._expired().select("expired_day").distinct()
        inventory = self.inventory()
        expired_days = {
            day
            for (day,) in days.join(
                inventory, expr("expired_day <=> date"), "left_anti"
            ).collect()
        }
        return {
            day: folder
            for day, folder in self._files.day_folders().items()
            if day in expired_days
        }

    def require_days(self) -> None:
        """Raise ``ValueError`` unless the table is partitioned by date."""
        if not self.layout.daily:
            raise ValueError(f"{self.folder.path} isn't split by day")

    def _overwrite(
        self, partitioned_rows: DataFrame, partitions: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions that the rows belong to, and clear any of ``partitions`` that receive no rows."""
        with self._change() as staging_dir:
            self._stage(staging_dir, partitioned_rows, partitions)

    @contextmanager
    def _change(self) -> Iterator[Folder]:
        """Yield a staging directory, and commit its rows to the table if the block exits without an error."""
        staging_dir = (self.folder / _STAGED).fresh("rows")
        try:
            with small_splits(self.folder.spark):
                yield staging_dir
        except Exception:
            staging_dir.remove()
            raise
        if staging_dir.exists():
            staging_dir.mark(_COMPLETE)
            self._write_staged(staging_dir)
            (staging_dir / _COMPLETE).remove()
            staging_dir.remove()

    def _stage(
        self,
        staging_dir: Folder,
        partitioned_rows: DataFrame,
        partitions: DataFrame | None,
    ) -> None:
        """Stage the rows with one file per task, so that committing them needs no further shuffle."""
        self._inventory.complete()
        partitioned_rows.write.options(
            compression="zstd", **PARQUET_V2_OPTIONS
        ).parquet((staging_dir / "filled").path)
        if partitions is not None:
            non_empty = self._folders_of(
                _filter_retained_rows(self._staged_rows(staging_dir))
            )
            # Spark overwrites only partitions that receive rows, so empty ones get a null placeholder that scans skip.
            join_on_partitions(
                self._folders_of(partitions), non_empty, "left_anti"
            ).write.parquet((staging_dir / "emptied").path)

    @staging_scope()
    def _stage_merge(
        self,
        staging_dir: Folder,
        incoming: DataFrame,
        version: Sequence[str],
        across_days: bool,
    ) -> None:
        partitions = stage(
            incoming.groupBy(self._folder_columns).count(), self.folder.spark
        )
        if not (incoming_count := partitions.agg(F.sum("count")).first()[0]):
            return
        if keys_may_move := across_days and self.layout.keys_can_change_day:
            partitions = stage(
                self._folders_of(partitions, self._moved(incoming, partitions))
            )
        existing = self._in_folders(partitions).withColumn("_incoming", lit(False))
        combined = existing.unionByName(incoming.withColumn("_incoming", lit(True)))
        group_columns = RUN_KEY if across_days else (*RUN_KEY, *self._folder_columns)
        flagged = flag_upsert_rows(
            self._files.by_run(combined, existing.count() + incoming_count),
            self.layout.key,
            version,
            group_columns,
        )
        self._stage(
            staging_dir, flagged.drop("_run"), partitions if keys_may_move else None
        )

    def _write_staged(self, staging_dir: Folder) -> None:
        rows = _filter_retained_rows(self._staged_rows(staging_dir))
        self._files.save(rows)
        self._inventory.renew(rows)
        staging_dir.mark(_WRITTEN)

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        schema = struct(self._files.schema, _MERGE_FLAGS_SCHEMA)
        if not staging_dir.exists():
            return empty_dataframe(staging_dir.spark, schema)
        return staging_dir.spark.read.schema(schema).parquet(
            staging_dir.path, recursiveFileLookup=True
        )

    def _unfinished(self) -> list[Folder]:
        staging_dirs = (
            self.folder / _STAGED / name for name in (self.folder / _STAGED).names()
        )
        return [
            folder
            for folder in staging_dirs
            if (folder / _COMPLETE).exists() and not (folder / _WRITTEN).exists()
        ]

    def _require_finished(self) -> None:
        if self._unfinished():
            raise UnfinishedChange(
                f"{self.folder.path} is being changed; wait for its writer, or recover the table"
            )

    def _expired(self) -> DataFrame:
        return self.folder.spark.read.schema(_EXPIRY_SCHEMA).parquet(
            self._expiries.folder.path
        )

    def _retained(self, partitioned_rows: DataFrame) -> DataFrame:
        """Filter out rows or partition statistics written at or before their date's latest expiry."""
        if not self._expiries.folder.exists():
            return partitioned_rows
        # Small enough to broadcast: one row per date and expiry.
        expiries = broadcast(self._expired())
        return partitioned_rows.join(
            expiries,
            expr("date <=> expired_day AND stored_at <= expired_at"),
            "left_anti",
        )

    def _now(self) -> int:
        """Return the current time in microseconds, kept later than every expiry even if the clock moved backwards."""
        last_expiry = (
            self._expiries.folder.exists()
            and self._expired().agg(F.max("expired_at")).first()[0]
        )
        return max(time.time_ns() // 1000, (last_expiry or 0) + 1)

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Recover the table, then add a ``stored_at`` write timestamp and the partition columns to the rows."""
        return self.recover()._files.place(
            rows.withColumn("stored_at", lit(self._now()))
        )

    def _latest(self, rows: DataFrame, version: Sequence[str]) -> DataFrame:
        """Deduplicate to the highest version of each key, partitioned for writing."""
        key = list(dict.fromkeys([*self.layout.key, *RUN_KEY]))
        return deduplicate_keep_last(
            self._files.by_run(rows, rows.count()), key, version
        ).drop("_run")

    def _moved(self, incoming: DataFrame, partitions: DataFrame) -> DataFrame:
        """Return the existing rows that match an incoming key but are stored outside the incoming ``partitions``."""
        key = list(self.layout.key)
        other_partitions = stage(
            join_on_partitions(
                self._near(incoming),
                partitions.select(self._folder_columns),
                "left_anti",
            )
        )
        return self._in_folders(other_partitions).join(
            incoming.select(key), key, "left_semi"
        )

    def _near(self, incoming: DataFrame) -> DataFrame:
        """Return the partitions that may contain the incoming keys."""
        if not self.layout.keys_can_change_day:
            return self._folders_of(incoming)
        by_partition = incoming.groupBy("date", col("symbol_block").alias("block"))
        id_ranges = by_partition.agg(
            F.min("agg_trade_id").alias("lo"), F.max("agg_trade_id").alias("hi")
        ).drop("date")
        return self.inventory().join(
            id_ranges,
            expr("symbol_block = block AND first_id <= hi AND last_id >= lo"),
            "semi",
        )

    def _in_folders(self, partitions: DataFrame) -> DataFrame:
        return join_on_partitions(
            self._scan(self._paths_of(partitions)),
            partitions.select(self._folder_columns),
        )

    def _folders_of(self, *dfs: DataFrame) -> DataFrame:
        return union_all(df.select(self._folder_columns) for df in dfs).distinct()

    def _paths(self, selector: PartitionSelector = everything) -> list[str]:
        self._require_finished()
        return self._files.paths(selector)

    def _paths_of(self, partitions: DataFrame) -> list[str]:
        """Return paths covering the partitions' dates and symbols, narrowed by common block prefix for one symbol."""
        day = col("date") if self.layout.daily else lit(None).cast("date")
        distinct_aggs = collect_set(F.struct(day)), collect_set(expr(SYMBOL_LABEL_EXPR))
        days, labels, *block_bounds = partitions.agg(
            *distinct_aggs, F.min("symbol_block"), F.max("symbol_block")
        ).first()
        pattern = (
            commonprefix(block_bounds) + "*"
            if len(labels) == 1
            else _build_label_glob(labels)
        )
        return self._paths(make_day_selector({day for (day,) in days}, pattern))

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._retained(self._files.scan(paths))

    def _condition(
        self,
        symbols: Collection[str] | None,
        start: TimestampLike | None,
        end: TimestampLike | None,
    ) -> Column:
        """Build a row filter, with matching predicates on the partition columns to enable partition pruning."""
        predicate = in_range("ts", start, end)
        if self.layout.daily:
            predicate &= in_days("date", start, end)
        if symbols is not None:
            predicate &= isin_strings("symbol", symbols) & isin_strings(
                SYMBOL_LABEL_EXPR, set(map(folder_label, symbols))
            )
        return predicate


def filter_by_symbols(rows: DataFrame, symbols: SymbolFilter) -> DataFrame:
    """Filter the rows to the given symbols, or return them all if ``symbols`` is None."""
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return rows if symbols is None else rows.filter(isin_strings("symbol", symbols))


def _filter_retained_rows(staged_rows: DataFrame) -> DataFrame:
    """Return the staged rows to commit. The merge flags are null unless the rows were staged by a merge."""
    return staged_rows.filter(~coalesce("_dropped", lit(False))).drop(
        *_MERGE_FLAGS_SCHEMA.names
    )


def _build_symbol_glob(symbols: Collection[str] | None) -> str | None:
    return (
        "*" if symbols is None else _build_label_glob(set(map(folder_label, symbols)))
    )


def _build_label_glob(labels: Collection[str]) -> str | None:
    return f"{{{','.join(sorted(labels))}}}@*" if labels else None


def _day_overlaps(
    day: date | None, start: TimestampLike | None, end: TimestampLike | None
) -> bool:
    if day is None:
        return start is None and end is None
    return (start is None or as_datetime(start).date() <= day) and (
        end is None or day <= as_datetime(end).date()
    )

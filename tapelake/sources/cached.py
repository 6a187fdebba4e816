"""Cache small, frequently read tables in executor memory."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapelake.functions.time import TimestampLike, in_range
from tapelake.sources.layouts import folder_label
from tapelake.sources.partitioned import isin_strings
from tapelake.sources.tables import Table

_FILES_PER_PARTITION = 64


class CachedTable(Table):
    """A symbol-partitioned table whose rows are cached after applying ``prepare``.

    Spark gives every file it writes a unique name, so listing the requested symbols' partitions is enough to detect
    writes from this or any other application. Each read checks the listing and reloads the table if the cache is stale.
    """

    def __init__(self, table: Table, prepare: Callable[[DataFrame], DataFrame]):
        super().__init__(table.folder, table.layout)
        self._prepare = prepare
        self._lock = Lock()
        self._rows: DataFrame | None = None
        self._files_by_label: dict[str, set[str]] = {}

    def read(
        self,
        symbols: Collection[str] | None = None,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> DataFrame:
        """Read like ``Table.read``, but return cached rows with ``prepare`` applied."""
        labels = None if symbols is None else set(map(folder_label, symbols))
        with self._lock:
            cached_files = {
                label: paths
                for label, paths in self._files_by_label.items()
                if labels is None or label in labels
            }
            if self._rows is None or self._listing(labels) != cached_files:
                self._load()
            df = self._rows
        if symbols is not None:
            df = df.filter(isin_strings("symbol", symbols))
        return (
            df
            if start is None and end is None
            else df.filter(in_range("ts", start, end))
        )

    def release(self) -> None:
        """Unpersist the cached rows. The next read reloads them."""
        if self._rows is not None:
            self._rows.unpersist()
            self._rows = None

    def _load(self) -> None:
        self.release()
        self._files_by_label = self._listing(None)
        # The UUID filter makes the plan unique, so Spark won't reuse this cache for readers that skip the staleness check.
        df = self._prepare(super().read().filter(lit(uuid.uuid4().hex).isNotNull()))
        self._rows = df.coalesce(
            len(self._files_by_label) // _FILES_PER_PARTITION + 1
        ).persist()
        self._rows.count()

    def _listing(self, labels: Collection[str] | None) -> dict[str, set[str]]:
        files_by_label = defaultdict(set)
        for label in ["*"] if labels is None else labels:
            for path in self.folder.paths(f"symbol_block={label}@0/*.parquet"):
                files_by_label[
                    path.rpartition("symbol_block=")[2].partition("@")[0]
                ].add(path)
        return files_by_label

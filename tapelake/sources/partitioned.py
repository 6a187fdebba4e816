"""Read and write partitioned Parquet using Spark's built-in data source.

Sets of partitions are represented as DataFrames of the layout's partition columns.
"""

import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.types import StructType

from tapelake.folders import Folder
from tapelake.operators.partitioning import spread
from tapelake.schemas import struct
from tapelake.sources.layouts import Layout

# File suffix that Spark uses for each compression codec.
COMPRESSION_SUFFIXES = {
    "snappy": ".snappy.parquet",
    "gzip": ".gz.parquet",
    "zstd": ".zstd.parquet",
}

# Parquet v2 delta-encodes IDs and timestamps, which halves the size of sorted trades.
PARQUET_V2_OPTIONS = {"parquet.writer.version": "v2"}
# These files expand more than tenfold when decoded, so a task sorting a default 128 MB split would spill.
SPLIT_BYTES = 16 * 2**20
# Shuffle key used by ``PartitionedFiles.by_run``.
RUN_KEY = ("symbol", "_run")

_SPLIT_OPTION = "spark.sql.files.maxPartitionBytes"
_NULL_DATE_PARTITION = "date=__HIVE_DEFAULT_PARTITION__"

# Maps a day to a glob of ``symbol_block`` values to read, or None to skip it. The day is None for non-daily tables.
PartitionSelector = Callable[[date | None], str | None]


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``SPLIT_BYTES``, keeping a smaller session setting if there is one.

    A larger session setting suits ordinary files, so it is restored on exit.
    """
    original_size = spark.conf.get(_SPLIT_OPTION, None)
    if original_size and _parse_byte_size(original_size) <= SPLIT_BYTES:
        yield
        return
    spark.conf.set(_SPLIT_OPTION, str(SPLIT_BYTES))
    try:
        yield
    finally:
        if original_size:
            spark.conf.set(_SPLIT_OPTION, original_size)
        else:
            spark.conf.unset(_SPLIT_OPTION)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def everything(_day: date | None) -> str:
    return "*"


def make_day_selector(
    days: Collection[date | None], pattern: str = "*"
) -> PartitionSelector:
    return lambda day: pattern if day in days else None


def list_date_partitions(table_folder: Folder) -> dict[date | None, Folder]:
    """Return a table's ``date`` partition folders, keyed by day."""
    names = table_folder.names("date=*")
    days = (
        (
            None
            if name == _NULL_DATE_PARTITION
            else date.fromisoformat(name.partition("=")[2])
        )
        for name in names
    )
    return {day: table_folder / name for day, name in zip(days, names, strict=True)}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def isin_strings(sql_expr: str, values: Collection[str]) -> Column:
    """Build an ``isin`` for thousands of strings, sent to the JVM as one expression. Hex literals avoid escaping."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return expr(f"{sql_expr} IN ({literals})") if values else lit(False)


def join_on_partitions(
    df: DataFrame, partitions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join on partition columns, null-safe on ``date``. A small side lets Spark prune partitions by ``symbol_block``."""
    partition_keys = partitions.filter(col("symbol_block").contains("@"))
    partition_keys = partition_keys.withColumnsRenamed(
        {"date": "_date", "symbol_block": "_symbol_block"}
    )
    join_condition = col("symbol_block") == col("_symbol_block")
    if "_date" in partition_keys.columns:
        join_condition &= col("date").eqNullSafe(col("_date"))
    return df.join(partition_keys, join_condition, how).drop("_date", "_symbol_block")


@dataclass(frozen=True)
class PartitionedFiles:
    """The Parquet files of one table. Use ``place`` to add the layout's partition columns before writing."""

    folder: Folder
    layout: Layout
    compression: str

    def __post_init__(self):
        if self.compression not in COMPRESSION_SUFFIXES:
            raise ValueError(
                f"Compression must be one of {', '.join(COMPRESSION_SUFFIXES)}, not {self.compression!r}"
            )

    @property
    def schema(self) -> StructType:
        return struct(self.layout.schema, self.layout.folder_schema)

    def day_folders(self) -> dict[date | None, Folder]:
        """Return the folder for each day. The None key holds rows with null timestamps, or an entire non-daily table."""
        if self.layout.daily:
            return list_date_partitions(self.folder)
        return {None: self.folder} if self.folder.holds("symbol_block=*") else {}

    def paths(self, selector: PartitionSelector = everything) -> list[str]:
        """Return input paths for the selected partitions, omitting globs with no matches, which would fail the read."""
        folders_by_day = self.day_folders()
        patterns = {day: selector(day) for day in folders_by_day}
        if set(patterns.values()) == {"*"}:
            return [self.folder.path]
        globs = (
            (folders_by_day[day], f"symbol_block={pattern}")
            for day, pattern in patterns.items()
            if pattern
        )
        return [(parent / glob).path for parent, glob in globs if parent.holds(glob)]

    def scan(self, paths: list[str]) -> DataFrame:
        """Read the rows under ``paths``, including their partition columns."""
        if not paths:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).filter("symbol IS NOT NULL")

    def place(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with null, and add the partition columns."""
        input_cols = set(df.columns)
        cast_exprs = [
            f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.layout.schema
        ]
        return df.selectExpr(*cast_exprs).withColumns(self.layout.folder_values())

    def by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance so each table partition goes to one task, unless it is large enough for Spark to split it."""
        return df.hint("rebalance", *self.layout.folder_schema.names)

    def by_run(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition so each run of adjacent keys goes to one task, sized for approximately ``row_count`` rows.

        This co-locates both the versions of a key and the rows of a file, so deduplication and writing share a shuffle.
        """
        return spread(
            df.withColumn("_run", self.layout.run()),
            RUN_KEY,
            row_count / self.layout.rows_per_task,
        )

    def save(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` with a single dynamic partition overwrite.

        Each task writes a sorted file per partition it has rows for, so apply ``by_folder`` or ``by_run`` first.
        """
        partition_cols = self.layout.folder_schema.names
        sorted_df = df.sortWithinPartitions(
            *partition_cols, *(asc_nulls_last(name) for name in self.layout.order)
        )
        writer = sorted_df.write.options(
            partitionOverwriteMode="dynamic", **PARQUET_V2_OPTIONS
        )
        with small_splits(self.folder.spark):
            writer.parquet(
                self.folder.path,
                mode="overwrite",
                partitionBy=partition_cols,
                compression=self.compression,
            )

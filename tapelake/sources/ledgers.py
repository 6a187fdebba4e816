"""Append-only Parquet tables with idempotent writes."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tapelake.folders import Folder
from tapelake.schemas import LONG, struct
from tapelake.sources.partitioned import empty_dataframe


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of immutable rows written once per key, such as rejected records."""

    folder: Folder
    key: Sequence[str]

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.folder.path)

    def add(self, df: DataFrame, *, unique: bool = False) -> None:
        """Append rows with new keys. Set ``unique`` if ``df`` is already deduplicated by key to avoid a shuffle.

        The first key column is numeric and mostly increasing, so only existing rows within its range are compared.
        """
        key_cols = list(self.key)
        new_rows = df if unique else df.dropDuplicates(key_cols)
        if self.folder.exists():
            row_count, min_key, max_key = df.agg(
                count("*"), F.min(key_cols[0]), F.max(key_cols[0])
            ).first()
            if not row_count:
                return
            existing = self.folder.spark.read.schema(
                df.select(key_cols).schema
            ).parquet(self.folder.path)
            existing = existing.filter(
                col(key_cols[0]).between(min_key, max_key) | col(key_cols[0]).isNull()
            )
            new_rows = new_rows.join(
                existing,
                [new_rows[name].eqNullSafe(existing[name]) for name in key_cols],
                "left_anti",
            )
        # Use a unique attempt ID so this append can't commit partial files left behind by a killed job.
        writer = new_rows.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.folder.path)


@dataclass(frozen=True)
class BatchLog:
    """A log partitioned by micro-batch ID, so a replayed batch overwrites its previous output."""

    folder: Folder
    schema: StructType
    split_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return _read_if_exists(self.folder, struct(self.schema, batch_id=LONG))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing other partitions. Only works for logs without ``split_by`` columns."""
        return _read_if_exists(self.folder / f"batch_id={batch_id}", self.schema)

    def record(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.select(*self.schema.names, lit(batch_id).alias("batch_id")).hint(
            "rebalance", *self.split_by
        )
        writer = batch_df.write.partitionBy(*self.split_by, "batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.folder.path)


def _read_if_exists(folder: Folder, schema: StructType) -> DataFrame:
    spark = folder.spark
    return (
        spark.read.schema(schema).parquet(folder.path)
        if folder.exists()
        else empty_dataframe(spark, schema)
    )

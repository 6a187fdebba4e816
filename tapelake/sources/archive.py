"""Read legacy stores with one Parquet file per symbol, or per symbol and day, alongside hot copies and non-data files."""

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    length,
    lit,
    replace,
    substr,
    unix_micros,
    url_decode,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type

from tapelake.folders import Folder, stage
from tapelake.functions.numbers import floor_div
from tapelake.functions.time import from_micros
from tapelake.operators.ordering import with_distributed_position
from tapelake.operators.versions import union_all
from tapelake.schemas import LONG, STRING, struct
from tapelake.session import register_pickle_by_value, shuffle_partitions
from tapelake.sources.partitioned import empty_dataframe

register_pickle_by_value(__name__)

FILES_PER_WAVE = 10_000

_FILE_METADATA_SCHEMA = "name string, columns string, time string"
_NANOS_PER_UNIT = {"ms": 1_000_000, "us": 1000, "ns": 1}


def is_data_file() -> Column:
    """Check whether ``file_name`` is a Parquet file other than a hot copy."""
    return col("file_name").endswith(".parquet") & ~col("file_name").endswith(
        "_hot.parquet"
    )


def is_history_file() -> Column:
    """Check whether ``file_name`` is exactly ``<symbol>.parquet`` or ``<symbol>_YYYYMMDD.parquet`` for the row's symbol."""
    file_name = col("file_name")
    suffix = substr(file_name, length("symbol") + 1)
    return file_name.startswith(col("symbol")) & suffix.rlike(
        r"\A(_[0-9]{8})?\.parquet\z"
    )


def with_microsecond_time(df: DataFrame) -> DataFrame:
    """Replace ``ts_ns`` (epoch nanoseconds) with the microsecond-precision timestamp ``ts``."""
    return df.withColumn(
        "ts", from_micros(floor_div("ts_ns", _NANOS_PER_UNIT["us"]))
    ).drop("ts_ns")


def read_archive_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_wave: int = FILES_PER_WAVE,
) -> Iterator[DataFrame]:
    """Read a folder's data files into a common schema, with ``ts_ns``, ``file_name``, ``file_seq`` and ``row_seq``.

    Yields one DataFrame per batch of up to ``files_per_wave`` files, in modification time order. Only one batch's file
    names are collected to the driver at a time. ``file_seq`` is the file's modification time, and ``row_seq`` is the
    row's index within the file.

    Because of schema drift, files differ in timestamp units, integer versus floating-point types and available columns,
    so a single scan can't read them all. Executors read the Parquet footers, and each group of files with the same
    schema gets its own scan, which splits large files by row group.
    """
    archive = Folder(spark, folder)
    value_schema = StructType([field for field in schema if field.name != "ts"])
    if not archive.exists():
        raise ValueError(f"There is no archive at {folder}")
    if files_per_wave < 1:
        raise ValueError(f"A wave needs at least one file, got {files_per_wave}")
    if not archive.holds("*.parquet"):
        return
    listing_df = (
        spark.read.load(f"{_escape_glob(folder)}/*.parquet", "binaryFile")
        .select(_file_lineage_columns())
        .where(is_data_file())
    )
    files_df = stage(
        with_distributed_position(listing_df, [], ["file_seq", "file_name"])
    )
    uri = archive.uri()
    for batch_start in range(1, files_df.count() + 1, files_per_wave):
        batch_df = files_df.where(
            col("position").between(batch_start, batch_start + files_per_wave - 1)
        )
        batch_df = batch_df.repartition(shuffle_partitions(spark), "position")
        file_schemas_df = batch_df.mapInArrow(
            lambda batches: _read_file_schemas(batches, uri, value_schema.names),
            _FILE_METADATA_SCHEMA,
        )
        yield _rows(
            archive,
            file_schemas_df,
            struct(
                value_schema, ts_ns=LONG, file_name=STRING, file_seq=LONG, row_seq=LONG
            ),
        )


def _rows(
    archive: Folder, file_schemas_df: DataFrame, target_schema: StructType
) -> DataFrame:
    scans = [empty_dataframe(archive.spark, target_schema)]
    for schema_ddl, ts_expr, file_names in (
        file_schemas_df.groupBy("columns", "time").agg(collect_list("name")).collect()
    ):
        df = archive.spark.read.schema(schema_ddl).parquet(
            *(_escape_glob((archive / name).path) for name in file_names)
        )
        df = df.select(
            "*",
            *_file_lineage_columns(),
            expr("_metadata.row_index AS row_seq"),
            expr(f"{ts_expr} AS ts_ns"),
        )
        scans.append(
            df.select(
                *(
                    col(name).cast(target_schema[name].dataType)
                    for name in df.drop("timestamp").columns
                )
            )
        )
    return union_all(scans)


def _file_lineage_columns() -> list[Column]:
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return [
        file_name.alias("file_name"),
        unix_micros("_metadata.file_modification_time").alias("file_seq"),
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_file_schemas(
    batches: Iterator[pa.RecordBatch], folder_uri: str, column_names: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's DDL schema for the requested columns and a SQL expression for its timestamp in nanoseconds."""
    filesystem, root = fs.FileSystem.from_uri(folder_uri)
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        parquet_schema = pq.read_metadata(
            f"{root}/{name}", filesystem=filesystem
        ).schema
        arrow_types = {
            field.name: field.type
            for field in parquet_schema.to_arrow_schema()
            if field.type != pa.null()
        }
        column_defs = [
            f"{column} {from_arrow_type(arrow_types[column]).simpleString()}"
            for column in column_names
            if column in arrow_types
        ]
        if "timestamp" not in arrow_types:
            ts_expr = "NULL"
        elif any(
            column.name == "timestamp" and column.physical_type == "INT96"
            for column in parquet_schema
        ):
            column_defs = [*column_defs, "timestamp timestamp_ltz"]
            ts_expr = f"unix_micros(timestamp) * {_NANOS_PER_UNIT['us']}"
        else:
            column_defs = [*column_defs, "timestamp long"]
            ts_expr = f"timestamp * {_NANOS_PER_UNIT[arrow_types['timestamp'].unit]}"
        if column_defs:
            yield pa.record_batch(
                {"name": [name], "columns": [", ".join(column_defs)], "time": [ts_expr]}
            )

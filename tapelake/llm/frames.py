"""DataFrame utilities shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, transform, xxhash64

from tapelake.folders import stage
from tapelake.session import settings

ROW_KEY_SCHEMA = "row struct<id: long, content: long>"

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(rows: DataFrame, *, result: bool = False) -> DataFrame:
    """Materialize a DataFrame in the shared staging directory and clean up its upstream shuffle files.

    Materialize an aggregate before joining it back to its input. Spark then knows its size and can split skewed join
    partitions, which it cannot do while the aggregate shares the join's partitioning.
    """
    with settings(rows.sparkSession, _MATERIALIZE_CONF):
        return stage(rows, result=result)


def num_partitions_for(total_size: int | None, max_partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // max_partition_size))


def row_key(id_col: str = "doc_id", *content_cols: str) -> Column:
    """Build the ``row`` key, which distinguishes rows even with duplicate or null ids. Identical rows share a key."""
    hashes = xxhash64(id_col).alias("id"), xxhash64(*content_cols or ["text"]).alias(
        "content"
    )
    return F.struct(*hashes).alias("row")


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    temp_col = _temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(
    rows: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` and add the fields of the struct ``result(match)`` as columns.

    ``match`` is the single row of ``lookup`` whose first column equals ``join_key``, as a struct, or null if there is
    none. The key is computed before the join, so texts are shuffled only if they are used downstream.
    """
    left_key = _temp_column_name()
    right_key = _temp_column_name()
    match_col = _temp_column_name()
    packed = lookup.select(
        lookup[0].alias(right_key), F.struct(*lookup.columns[1:]).alias(match_col)
    )
    joined = rows.withColumn(left_key, join_key).join(
        packed, col(left_key) == col(right_key), "left"
    )
    return with_struct_fields(joined, result(col(match_col))).drop(
        left_key, right_key, match_col
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a loop over an array."""
    return transform(F.array(value), lambda x: func(x))[0]


def remove_at_indices(items: Column, indices: Column) -> Column:
    """Remove the array elements at the given 0-based indices, in linear time."""

    def remove_elements(array: Column) -> Column:
        remaining_indices = array_except(transform(array, lambda _, i: i), indices)
        return transform(remaining_indices, lambda i: array[i])

    return once(items, remove_elements)


class CachedBroadcast:
    """A broadcast variable that each Python worker deserializes once and caches across tasks.

    Unlike a plain broadcast, it includes its class definitions, so executors don't need the library installed.
    """

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast on the driver and executors. Call only when no plan that uses it will run again."""
        self._broadcast.destroy(blocking=True)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"

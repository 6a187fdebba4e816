"""Repartitioning that scales the partition count with data volume to bound per-task memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapelake.session import shuffle_partitions


def spread(
    df: DataFrame, partition_cols: Sequence[str], target_partitions: float
) -> DataFrame:
    """Repartition by ``partition_cols``, into about ``target_partitions`` if that exceeds the default parallelism.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort or explode the rows.
    Downstream windows and aggregations whose keys include ``partition_cols`` need no further shuffle.
    """
    spark = df.sparkSession
    if target_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return df.repartition(*partition_cols)
    return df.repartition(math.ceil(target_partitions), *partition_cols)

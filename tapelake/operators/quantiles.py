"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    log2,
    percentile_approx,
    rint,
    signum,
    when,
)

from tapelake.functions.numbers import zero_if_null
from tapelake.operators.ordering import running_sum

_BINS_PER_DOUBLING = 1024
_BELOW_SMALLEST_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, with one column per entry in ``probabilities``.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This instead counts each
    distinct value and ranks the values within narrow logarithmic bins, which are distributed across the cluster.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(value_col, *group_cols)
        .agg(count("*").alias("copies"))
    )
    log_magnitude = (
        log2(F.abs(value_col)) - _BELOW_SMALLEST_EXPONENT
    ) * _BINS_PER_DOUBLING
    ranked = running_sum(
        value_counts,
        group_cols,
        zero_if_null(rint(signum(value_col) * log_magnitude)),
        [value_col],
        "copies",
        "rank",
    )

    def interpolate_quantile(probability: float) -> Column:
        index = (col("rank_overall") - 1) * probability
        lower = F.min(when(col("rank") > floor(index), col(value_col)))
        upper = F.min(when(col("rank") > ceil(index), col(value_col)))
        weight = F.max(index - floor(index))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(*group_cols).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def sketched_quantiles(
    grouped: GroupedData,
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str,
    relative_error: float,
) -> DataFrame:
    """Compute each group's exact count and approximate quantiles, with rank error at most ``relative_error * count``."""
    estimates = percentile_approx(
        value_col, list(probabilities.values()), round(1 / relative_error)
    )
    summary = grouped.agg(
        count(value_col).alias(count_col), estimates.alias("_estimates")
    )
    return summary.withColumns(
        {name: get("_estimates", i) for i, name in enumerate(probabilities)}
    ).drop("_estimates")

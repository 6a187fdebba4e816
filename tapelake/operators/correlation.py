"""Pairwise return correlations and groups of correlated symbols.

A self-join on timestamp would produce a row for every pair of symbols in every bucket. Instead, symbols are
hash-partitioned into panels of a few hundred, and each task multiplies the return matrices of two panels.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapelake.folders import stage
from tapelake.operators.graphs import connected_components
from tapelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SHARED_RETURNS = 10
PANEL_SYMBOLS = 256

_PAIR_SCHEMA = "a string, b string, shared_returns long, correlation double"
# Below this fraction of the sum of squares, a variance computed by subtraction suffers catastrophic cancellation.
_MIN_RELATIVE_VARIANCE = 1e-4


def pair_correlations(
    returns: DataFrame,
    min_shared: int = MIN_SHARED_RETURNS,
    min_correlation: float | None = None,
    panel_symbols: int = PANEL_SYMBOLS,
) -> DataFrame:
    """Compute the Pearson correlation of ``log_return`` for symbol pairs sharing at least ``min_shared`` timestamps.

    Only shared timestamps are used. The correlation is null if either symbol's returns are constant over them. If
    ``min_correlation`` is set, pairs below it are filtered out in the task that computes them. ``returns`` is read twice.
    """
    valid_returns = returns.where(col("log_return").isNotNull()).select(
        "symbol", "ts", "log_return"
    )
    num_panels = max(
        1, math.ceil(valid_returns.select("symbol").distinct().count() / panel_symbols)
    )
    tiled = valid_returns.withColumn(
        "panel", pmod(xxhash64("symbol"), num_panels)
    ).withColumn("partner", explode(sequence(lit(0), lit(num_panels - 1))))
    pairs = tiled.groupBy(
        least("panel", "partner"), greatest("panel", "partner")
    ).applyInPandas(
        lambda tile, pdf: _correlate_tile(tile, pdf, min_shared, min_correlation),
        _PAIR_SCHEMA,
    )
    ordered_symbols = [
        least("a", "b").alias("symbol_a"),
        greatest("a", "b").alias("symbol_b"),
    ]
    return pairs.select(*ordered_symbols, "shared_returns", "correlation")


def find_correlated_groups(
    returns: DataFrame,
    min_correlation: float = 0.6,
    min_shared: int = MIN_SHARED_RETURNS,
) -> DataFrame:
    """Return each symbol's connected component and degree in the graph of strongly correlated pairs."""
    correlated_pairs = pair_correlations(returns, min_shared, min_correlation)
    edges = stage(
        correlated_pairs.select(col("symbol_a").alias("a"), col("symbol_b").alias("b"))
    )
    components = connected_components(
        returns.select(col("symbol").alias("node")).distinct(), edges
    )
    sizes = components.groupBy("group").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("link_count"))
    node_stats = (
        components.join(sizes, "group")
        .join(degrees, "node", "left")
        .fillna({"link_count": 0})
    )
    renamed = node_stats.withColumnsRenamed({"node": "symbol", "group": "group_symbol"})
    return renamed.select("symbol", "group_symbol", "group_size", "link_count")


def _correlate_tile(
    tile: tuple[int, int],
    pdf: pd.DataFrame,
    min_shared: int,
    min_correlation: float | None,
) -> pd.DataFrame:
    matrix = pdf.pivot(index=["panel", "symbol"], columns="ts", values="log_return")
    left, right = (
        matrix[matrix.index.get_level_values("panel") == panel] for panel in tile
    )
    shared_counts, correlation = _correlate(
        left.to_numpy(), right.to_numpy(), min_shared
    )
    mask = shared_counts >= min_shared
    if min_correlation is not None:
        mask &= correlation >= min_correlation
    a, b = np.nonzero(np.triu(mask, 1) if tile[0] == tile[1] else mask)
    return pd.DataFrame(
        {
            "a": left.index.get_level_values("symbol")[a],
            "b": right.index.get_level_values("symbol")[b],
            "shared_returns": shared_counts[a, b].astype(np.int64),
            "correlation": correlation[a, b],
        }
    )


def _correlate(
    left: np.ndarray, right: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared observation counts and correlations between the rows of two matrices, treating NaN as missing."""
    has_x, has_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x = np.where(has_x, left, 0)
    y = np.where(has_y, right, 0)
    shared_counts = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / shared_counts
        sum_sq_dev_y = sum_sq_y - sum_y**2 / shared_counts
        correlation = (x @ y.T - sum_x * sum_y / shared_counts) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    is_unstable = (sum_sq_dev_x < _MIN_RELATIVE_VARIANCE * sum_sq_x) | (
        sum_sq_dev_y < _MIN_RELATIVE_VARIANCE * sum_sq_y
    )
    for a, b in zip(
        *np.nonzero(is_unstable & (shared_counts >= min_shared)), strict=True
    ):
        pair = np.array([x[a], y[b]])[:, has_x[a] * has_y[b] > 0]
        correlation[a, b] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return shared_counts, np.clip(correlation, -1, 1)

"""Liquidity regimes: order book snapshots clustered by spread and depth relative to their symbol's mean."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hypot,
    log,
    log1p,
)

from tapelake.folders import Folder, stage
from tapelake.functions.market import BASIS_POINTS

_FEATURES = ("width", "depth")
_SEEDS = range(5)
# K-means has converged once the centres move by less than this fraction of the points' dispersion.
_CONVERGENCE_TOLERANCE = 2e-3


def liquidity_features(quotes: DataFrame) -> DataFrame:
    """Compute log spread and log top-of-book quantity for quotes with positive quantity on both sides."""
    spread_bps = BASIS_POINTS * (col("best_ask") - col("best_bid")) / col("best_bid")
    bid_qty = col("bid_qty_1")
    ask_qty = col("ask_qty_1")
    return quotes.filter((bid_qty > 0) & (ask_qty > 0)).select(
        "symbol",
        "ts",
        log1p(spread_bps).alias("width"),
        log(bid_qty + ask_qty).alias("depth"),
    )


def learn_regimes(features: DataFrame, folder: Folder, num_regimes: int = 3) -> None:
    """Save per-symbol feature means and the k-means centres of the mean-centred features, tightest spread first."""
    means = features.groupBy("symbol").agg(
        *(avg(name).alias(f"mean_{name}") for name in _FEATURES)
    )
    means.write.parquet((folder / "symbol_means").path)
    points = stage(
        _center_features(features, folder)
        .groupBy(*_FEATURES)
        .agg(count("*").alias("weight"))
    )
    centres = np.reshape(
        _fit_cluster_centres(points, num_regimes), (-1, len(_FEATURES))
    )
    table = pa.table([np.arange(len(centres)), *centres.T], ["regime", *_FEATURES])
    features.sparkSession.createDataFrame(table).write.parquet(
        (folder / "centres").path
    )


def assign_regimes(features: DataFrame, folder: Folder) -> DataFrame:
    """Assign each snapshot the ``regime`` of the nearest saved centre, or null for a symbol not seen in training."""
    centres = features.sparkSession.read.parquet((folder / "centres").path).collect()
    distances = [
        hypot(col("width") - centre.width, col("depth") - centre.depth)
        for centre in sorted(centres)
    ]
    distances = array(*distances).cast("array<double>")
    regime = (array_position(distances, array_min(distances)) - 1).cast("int")
    return _center_features(features, folder).select(
        "symbol", "ts", regime.alias("regime")
    )


def _center_features(features: DataFrame, folder: Folder) -> DataFrame:
    means = features.sparkSession.read.parquet((folder / "symbol_means").path)
    centred_columns = {name: col(name) - col(f"mean_{name}") for name in _FEATURES}
    return features.join(means, "symbol", "left").withColumns(centred_columns)


def _fit_cluster_centres(points: DataFrame, num_regimes: int) -> list[list[float]]:
    """Fit k-means to distinct, weighted points and return the centres sorted by their cluster's mean ``width``.

    Retries with another seed if a cluster is empty.
    """
    num_points, dispersion = points.agg(count("*"), avg(hypot(*_FEATURES))).first()
    if num_points <= num_regimes:
        return sorted(list(point) for point in points.select(*_FEATURES).collect())
    vectors = points.withColumn("features", array_to_vector(array(*_FEATURES)))
    mean_width = F.sum(col("width") * col("weight")) / F.sum("weight")
    for seed in _SEEDS:
        model = KMeans(
            k=num_regimes,
            seed=seed,
            weightCol="weight",
            maxIter=300,
            tol=_CONVERGENCE_TOLERANCE * dispersion,
        ).fit(vectors)
        widths = dict(
            model.transform(vectors).groupBy("prediction").agg(mean_width).collect()
        )
        if len(widths) == num_regimes:
            break
    return [
        model.clusterCenters()[cluster].tolist()
        for cluster in sorted(widths, key=widths.get)
    ]

"""Connected components of a graph with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tapelake.llm.frames import num_partitions_for, settle
from tapelake.operators.graphs import resolve_roots


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` must be a staged table with two id columns. Each iteration hash-partitions the edges and finds each
    partition's components in memory. Every node is linked to the smallest root found for it, and conflicting
    assignments between partitions become the edges of the next iteration.
    """
    edges, resolved = edges.toDF("a", "b"), None
    while True:
        bucket = pmod(
            xxhash64("a", "b"), lit(num_partitions_for(edges.count(), edges_per_task))
        )
        stars = settle(
            edges.withColumn("share", bucket)
            .groupBy("share")
            .applyInArrow(_contract_to_stars, "node long, root long")
        )
        parent_links = stars.groupBy("node").agg(
            F.min("root").alias("target"), lit(1).alias("hops")
        )
        resolved = resolve_roots(
            parent_links if resolved is None else resolved.union(parent_links)
        )
        roots = resolved.select("node", col("target").alias("root"))
        edges = stars.toDF("a", "b")
        for endpoint in "ab":
            joined = edges.join(roots, col(endpoint) == col("node"), "left")
            edges = joined.withColumn(endpoint, coalesce("root", endpoint)).select(
                "a", "b"
            )
        edges = settle(edges.filter("a != b").distinct())
        if edges.isEmpty():
            return roots


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes != nodes[parent]
    return pa.table({"node": nodes[non_root], "root": nodes[parent][non_root]})

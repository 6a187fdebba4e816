"""Root resolution and connected components, in a number of iterations logarithmic in the path or component size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tapelake.folders import stage
from tapelake.operators.versions import union_all


def resolve_roots(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Resolve the ``target`` of every ``node`` to its root, summing ``hops`` along the path.

    The graph must be acyclic, with at most one outgoing edge per node. Uses pointer jumping, so each iteration
    doubles the distance that an edge spans.
    """
    while True:
        next_edges = edges.select(
            *group_cols,
            col("node").alias("target"),
            col("target").alias("next_target"),
            col("hops").alias("next_hops"),
        )
        edges = stage(
            edges.join(next_edges, ["target", *group_cols], "left").select(
                *group_cols,
                "node",
                coalesce("next_target", "target").alias("target"),
                coalesce(col("hops") + col("next_hops"), "hops").alias("hops"),
                col("next_target").isNotNull().alias("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group`` to ``nodes``: the smallest ``node`` in the same connected component, given edges ``(a, b)``.

    Each iteration links every node to its smallest neighbour, if that is smaller than the node itself, and contracts
    the resulting trees into their roots.
    """
    root_mappings = []
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("target")
        )
        roots = resolve_roots(parents.withColumn("hops", lit(1)))
        root_mappings.append(roots)
        contracted_edges = _replace_with_roots(
            _replace_with_roots(edges.select("a", "b"), "a", roots), "b", roots
        )
        edges = stage(contracted_edges.filter(col("a") != col("b")).distinct())
    components = nodes.withColumn("group", col("node"))
    if not root_mappings:
        return components
    return _replace_with_roots(
        components,
        "group",
        (
            root_mappings[0]
            if len(root_mappings) == 1
            else resolve_roots(union_all(root_mappings))
        ),
    )


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(col("node").alias(node_col), "target")
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, coalesce("target", node_col))
        .select(df.columns)
    )

"""Find where ingestion resumes for each symbol, based on how far landed pages extend its stored trades without a gap."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    try_subtract,
    when,
)

from tapelake.folders import stage
from tapelake.functions.numbers import zero_if_null
from tapelake.operators.graphs import resolve_roots
from tapelake.operators.ordering import ID_BLOCK_BITS, running_max
from tapelake.operators.versions import union_all
from tapelake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_resume_points(decoded_pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Advance each symbol's cursor from ``start_id`` through its pages, stopping at the first gap in ids.

    A page is eligible if its ``from_id`` is at most the cursor plus one; the eligible page with the highest trade id
    is chosen. A symbol without a cursor can only start from a page with a null ``from_id``. Pages that extend past
    the final ``end_id`` are unreachable because of a gap and are counted in ``stranded_pages``.
    """
    max_trade_id = array_max("records.agg_trade_id").alias("reach")
    pages = stage(
        decoded_pages.select("symbol", "page_id", "from_id", max_trade_id).distinct()
    )
    initial_ids = pages.groupBy("symbol").agg(
        F.max(when(col("from_id").isNull(), col("reach"))).alias("opening")
    )
    starts = initial_ids.join(cursors.select("symbol", "start_id"), "symbol", "left")
    starts = stage(
        starts.select(
            "symbol", "start_id", coalesce("start_id", "opening").alias("node")
        )
    )

    initial_hop = (col("start_id").isNull() & col("node").isNotNull()).cast("long")
    ends = starts.join(
        _resolve_chain_ends(pages, starts), ["symbol", "node"], "left"
    ).select(
        "symbol",
        "start_id",
        coalesce("target", "node").alias("end_id"),
        (zero_if_null("hops") + initial_hop).alias("moves"),
    )
    is_unreachable = col("reach").isNotNull() & (
        col("end_id").isNull() | (col("reach") > col("end_id"))
    )
    return (
        pages.join(ends, "symbol")
        .groupBy(*ends.columns)
        .agg(count_if(is_unreachable).alias("stranded_pages"))
    )


def _resolve_chain_ends(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the final cursor position and hop count for each start node.

    A cursor is always at a start id or at a page's highest id. A running max in id order finds the next move from
    each of these nodes. Paths are then compressed within id blocks and finally resolved across blocks.
    """
    cursor_nodes = union_all(
        [
            starts.select("symbol", "node"),
            pages.select("symbol", col("reach").alias("node")),
        ]
    )
    page_edges = pages.select(
        "symbol", try_subtract("from_id", lit(1)).alias("node"), "reach"
    )
    nodes = union_all([cursor_nodes, page_edges]).dropna(subset="node")
    nodes = nodes.groupBy("node", "symbol").agg(F.max("reach").alias("reach"))
    block = shiftright("node", ID_BLOCK_BITS)
    moves = running_max(nodes, ["symbol"], block, ["node"], "reach", "target").where(
        col("target") > col("node")
    )
    block_paths = stage(
        moves.select("symbol", "node", "target")
        .groupBy(block, "symbol")
        .applyInPandas(
            _compress_block_paths, "symbol string, node long, target long, hops long"
        )
    )
    entry_nodes = union_all(
        [
            starts.select("symbol", "node"),
            block_paths.select("symbol", col("target").alias("node")),
        ]
    )
    return resolve_roots(
        block_paths.join(entry_nodes.distinct(), ["node", "symbol"], "left_semi"),
        ["symbol"],
    )


def _compress_block_paths(moves: pd.DataFrame) -> pd.DataFrame:
    """Apply pointer jumping to one block's moves until every path leaves the block or ends."""
    moves = moves.sort_values("node")
    nodes = moves["node"].to_numpy()
    targets = moves["target"].to_numpy()
    hops = np.ones(len(nodes), dtype=np.int64)
    while True:
        next_idx = np.minimum(np.searchsorted(nodes, targets), len(nodes) - 1)
        has_next = nodes[next_idx] == targets
        if not has_next.any():
            return moves.assign(target=targets, hops=hops)
        targets = np.where(has_next, targets[next_idx], targets)
        hops = hops + has_next * hops[next_idx]

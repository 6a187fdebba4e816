"""Plan the minimum number of pages of consecutive ids needed to cover a set of gaps.

Each page starts at the lowest missing id not yet covered, so it depends on all preceding pages. That dependency reduces
to one value, the *overhang*: how far the last page extends past the last gap, which is less than the page size. Each id
block therefore independently builds a small lookup table from incoming coverage to outgoing overhang. A sequential
pass over these tables resolves each block's actual incoming coverage, and the blocks then plan their pages in parallel.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, shiftright

from tapelake.folders import stage
from tapelake.operators.ordering import ID_BLOCK_BITS, with_distributed_position
from tapelake.session import register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

_BLOCK_SCHEMA = "symbol string, block long"
_PAGES_PER_ROW = 2**16


def plan_pages(
    gaps: DataFrame, page_size: int, block_bits: int = ID_BLOCK_BITS
) -> DataFrame:
    """Plan the pages that cover disjoint gaps of positive ids.

    Returns each page's ``position`` within its symbol, the ``from_id`` to request, the last missing id it covers
    (``last_id``) and the number of missing ids it covers (``wanted_ids``). A page may span several gaps, and a gap
    may span several pages.
    """
    if page_size < 1:
        raise ValueError(f"The page size must be positive, got {page_size}")
    gaps = gaps.select(
        "symbol",
        shiftright("gap_start", block_bits).alias("block"),
        "gap_start",
        "gap_end",
    )
    summary_schema = f"{_BLOCK_SCHEMA}, gap_start long, gap_end long, given array<long>, left array<long>"
    summaries = gaps.groupBy("block", "symbol").applyInPandas(
        lambda pdf: _summarize_block(page_size, pdf), summary_schema
    )
    block_coverage = stage(
        summaries.groupBy("symbol").applyInPandas(
            _propagate_block_coverage, f"{_BLOCK_SCHEMA}, covered long"
        )
    )
    block_gaps = gaps.join(block_coverage, ["symbol", "block"])
    gaps = block_gaps.groupBy("block", "symbol").applyInPandas(
        lambda pdf: _with_gap_coverage(page_size, pdf), block_gaps.schema
    )
    gaps = stage(gaps)

    continued_pages = gaps.where("covered > 0").selectExpr(
        "*", f"gap_start - {page_size} + covered AS from_id"
    )
    stride = page_size * _PAGES_PER_ROW
    uncovered = gaps.where("covered <= gap_end - gap_start")
    uncovered = uncovered.selectExpr(
        "*", f"explode(sequence(gap_start + covered, gap_end, {stride}L)) AS first"
    )
    uncovered = uncovered.repartition(
        shuffle_partitions(gaps.sparkSession), "first", "symbol"
    )
    page_starts_expr = f"explode(sequence(first, first + least(gap_end - first, {stride - 1}), {page_size}L)) AS from_id"
    page_gap_pairs = continued_pages.union(
        uncovered.selectExpr("* EXCEPT (first)", page_starts_expr)
    )

    last_id = col("from_id") + least(
        col("gap_end") - col("from_id"), lit(page_size - 1)
    )
    missing_count = F.sum(last_id - greatest("from_id", "gap_start") + 1).alias(
        "wanted_ids"
    )
    pages = page_gap_pairs.groupBy("from_id", "symbol").agg(
        F.max(last_id).alias("last_id"), missing_count
    )
    return with_distributed_position(pages, ["symbol"], ["from_id"]).select(
        "symbol", "position", "from_id", "last_id", "wanted_ids"
    )


def _sweep_gap_coverage(
    page_size: int, gaps: pd.DataFrame, coverage: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the number of ids that earlier pages cover from the start of each gap, then the final overhang.

    ``gaps`` must be sorted, and ``coverage`` is the value for the first gap.
    """
    starts = gaps["gap_start"].to_numpy()
    ends = gaps["gap_end"].to_numpy()
    for gap_length, ids_to_next_gap in zip(
        ends - starts + 1, [*(starts[1:] - ends[:-1] - 1), 0], strict=True
    ):
        yield coverage
        coverage = np.maximum((coverage - gap_length) % page_size - ids_to_next_gap, 0)
    yield coverage


def _summarize_block(page_size: int, gaps: pd.DataFrame) -> pd.DataFrame:
    """Return a block's id range and its outgoing overhang as a step function of incoming coverage.

    ``given`` holds the coverage at which each step starts, and ``left`` holds the corresponding overhang.
    """
    gaps = gaps.sort_values("gap_start")
    (overhangs,) = deque(
        _sweep_gap_coverage(page_size, gaps, np.arange(page_size)), maxlen=1
    )
    step_starts = np.flatnonzero(np.diff(overhangs, prepend=-1))
    return gaps.head(1).assign(
        gap_end=gaps["gap_end"].max(),
        given=[step_starts],
        left=[overhangs[step_starts]],
    )


def _propagate_block_coverage(outlines: pd.DataFrame) -> pd.DataFrame:
    outlines = outlines.sort_values("block")
    coverage = []
    last_covered_id = 0
    for block in outlines.itertuples():
        coverage.append(max(last_covered_id - block.gap_start + 1, 0))
        last_covered_id = block.gap_end + int(
            block.left[np.searchsorted(block.given, coverage[-1], "right") - 1]
        )
    return outlines[["symbol", "block"]].assign(covered=coverage)


def _with_gap_coverage(page_size: int, gaps: pd.DataFrame) -> pd.DataFrame:
    gaps = gaps.sort_values("gap_start")
    *coverage, _ = _sweep_gap_coverage(page_size, gaps, gaps["covered"].iloc[0])
    return gaps.assign(covered=coverage)

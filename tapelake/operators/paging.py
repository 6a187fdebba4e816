"""Batch pagination over time-ordered rows, ranking only the time slots needed for the requested pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lag, least, lit, log2, struct

from tapelake.folders import stage
from tapelake.functions.numbers import floor_div
from tapelake.functions.time import floor_time, from_micros, micros
from tapelake.operators.ordering import ID_BLOCK_BITS, running_sum
from tapelake.operators.ranges import at_positions, in_position_blocks
from tapelake.operators.versions import union_all
from tapelake.operators.write_logs import LogSubset

# Skew threshold: a slot with more writes than this, including superseded ones, is ranked across multiple tasks.
CROWDED_SLOT = 2**ID_BLOCK_BITS

_ROWS_PER_SLOT = 128
_SLOTS_PER_BLOCK = 2**14
_REQUEST_COLUMNS = ["request_id", "symbol", "row_limit", "row_offset", "from_tail"]
_SLOT_KEY = ["slot", "symbol"]

# A page's first and last positions, given those of its time range. Both are non-decreasing in each input.
_PAGE_START = "if(from_tail, greatest({first}, {last} - row_offset - row_limit + 1), {first} + row_offset) AS lo"
_PAGE_END = "if(from_tail, {last} - row_offset, least({last}, {first} + row_offset + row_limit - 1)) AS hi"


def find_pages(log: LogSubset, requests: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the page of current (non-superseded) writes for each ``request_id``, with ``position`` 1 for the oldest.

    A request selects its symbol's rows between the times ``lo`` and ``hi``, skips ``row_offset`` rows (from the newest
    if ``from_tail``) and returns up to ``row_limit``. ``order`` is the timestamp followed by a numeric tiebreaker.

    Rows are bucketed into time slots, sized so that a typical row shares its slot with about a hundred others of its
    symbol. Per-slot counts locate each page to within a slot. Only slots that may contain a page or a range boundary
    are fetched, and ranking their rows together with the boundaries gives the exact page positions.

    Each superseded write gets a retraction entry with weight -1, which cancels it in both counts and ranks. Fetching,
    deduplication and ranking thus share one shuffle, even if the slots or superseded writes are too large to broadcast.
    """
    width = _estimate_slot_width(log.writes)

    def assign_slots(df: DataFrame, weight: int) -> DataFrame:
        return df.select(
            "*", floor_time("ts", width).alias("slot"), lit(weight).alias("rows")
        )

    boundaries_expr = (
        "inline(array(struct(lo AS at, -1 AS side), struct(hi AS at, 1 AS side)))"
    )
    boundaries = requests.filter("row_offset >= 0 AND lo <= hi").selectExpr(
        *_REQUEST_COLUMNS, boundaries_expr
    )
    boundaries = assign_slots(boundaries.withColumn("ts", from_micros("at")), 0)
    entries = union_all(
        [assign_slots(log.writes, 1), assign_slots(log.superseded, -1), boundaries]
    )
    candidate_slots = stage(_find_slots_to_rank(entries, boundaries, width))

    has_skewed_slots = not candidate_slots.filter("is_crowded").isEmpty()
    ranked = stage(
        _rank_entries(
            log, entries.join(candidate_slots, _SLOT_KEY), order[1], has_skewed_slots
        )
    )
    range_bounds = {"first": "min(position) + 1", "last": "max(position)"}
    page_bounds = expr(_PAGE_START.format(**range_bounds)), expr(
        _PAGE_END.format(**range_bounds)
    )
    pages = (
        ranked.filter("rows = 0")
        .groupBy(_REQUEST_COLUMNS)
        .agg(*page_bounds)
        .select("request_id", "symbol", "lo", "hi")
    )
    page_rows = at_positions(
        ranked.filter("rows = 1").selectExpr("position", *log.writes.columns), pages
    )
    return page_rows.selectExpr(
        "request_id", "position - lo + 1 AS position", *log.writes.columns
    )


def _estimate_slot_width(writes: DataFrame) -> int:
    """Estimate the slot width in microseconds from the row-weighted geometric mean of each symbol's row interval."""
    log_interval = log2(
        (micros(F.max("ts")) - micros(F.min("ts"))) / count("*") + 1
    ).alias("spacing")
    symbol_stats = (
        writes.groupBy("symbol").agg(count("*").alias("rows"), log_interval).coalesce(1)
    )
    return _ROWS_PER_SLOT << min(
        round(
            symbol_stats.selectExpr("sum(rows * spacing) / sum(rows)").first()[0] or 0
        ),
        40,
    )


def _find_slots_to_rank(
    entries: DataFrame, boundaries: DataFrame, width: int
) -> DataFrame:
    """Return the slots near a page or containing a range boundary. ``before`` counts the symbol's preceding rows."""
    count_exprs = expr("sum(greatest(rows, 0)) AS writes"), expr(
        "sum(greatest(-rows, 0)) AS superseded"
    )
    # Filter explicitly, or Spark infers this for only one of the running sum's two branches and scans the log twice.
    counts = entries.filter("symbol IS NOT NULL").groupBy(_SLOT_KEY).agg(*count_exprs)
    counts = counts.withColumn("rows", expr("writes - superseded"))
    slots = running_sum(
        counts,
        ["symbol"],
        floor_div(micros("slot"), width * _SLOTS_PER_BLOCK),
        ["slot"],
        "rows",
        "hi",
    )
    slots = stage(
        slots.selectExpr(
            *_SLOT_KEY,
            "hi - rows + 1 AS lo",
            "hi",
            f"writes > {CROWDED_SLOT} AS is_crowded",
        )
    )

    boundary_slots = boundaries.join(slots, _SLOT_KEY)
    min_page_start = expr(_PAGE_START.format(first="min(lo)", last="max(lo) - 1"))
    max_page_end = expr(_PAGE_END.format(first="min(hi) + 1", last="max(hi)"))
    page_blocks = in_position_blocks(
        boundary_slots.groupBy(_REQUEST_COLUMNS).agg(min_page_start, max_page_end)
    )
    page_slots = in_position_blocks(slots).join(
        page_blocks, ["_block", "symbol"], "left_semi"
    )
    output_cols = *_SLOT_KEY, "lo - 1 AS before", "is_crowded"
    return (
        page_slots.selectExpr(*output_cols)
        .union(boundary_slots.selectExpr(*output_cols))
        .distinct()
    )


def _rank_entries(
    log: LogSubset, entries: DataFrame, tiebreaker_col: str, has_skewed_slots: bool
) -> DataFrame:
    """Return the current writes and range boundaries with their ``position``.

    A lower boundary takes the position of the last write before its range, and an upper boundary that of the last
    write in it.
    """
    entries = entries.fillna({"side": 0})
    order_cols = ["ts", "side", tiebreaker_col]
    slot_window = Window.partitionBy(_SLOT_KEY).orderBy(
        *order_cols, "write_seq", "rows"
    )
    rank = F.sum("rows").over(slot_window.rowsBetween(Window.unboundedPreceding, 0))
    is_current = least("rows", lag("rows").over(slot_window)) >= 0
    ranked = (
        entries.filter("NOT is_crowded")
        .withColumns({"rank": rank, "stands": is_current})
        .filter("stands")
    )
    if has_skewed_slots:
        block = struct("ts", "side", floor(col(tiebreaker_col) / CROWDED_SLOT))
        skewed_entries = log.standing(entries.filter("is_crowded"))
        ranked = union_all(
            [
                ranked,
                running_sum(
                    skewed_entries, _SLOT_KEY, block, order_cols, "rows", "rank"
                ),
            ]
        )
    temp_cols = (
        "at",
        "slot",
        "before",
        "is_crowded",
        "side",
        "stands",
        "rank",
        "rank_overall",
    )
    return ranked.withColumn("position", col("before") + col("rank")).drop(*temp_cols)

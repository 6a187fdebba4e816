"""One-row summaries of each symbol's time spans, used to prefilter scans by timestamp.

In a summary, ``until`` is the latest end of the spans with no start, and ``since`` is the earliest start of the spans
with no end. Bounded spans are reduced to their ``earliest`` and ``latest`` timestamps and to ``days``, a bitmap of the
days they overlap, modulo 64. Two short spans a year apart therefore match one day in 32 rather than the whole year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tapelake.folders import stage
from tapelake.functions.time import in_range

# Shift distances are taken modulo 64, so combining both shifts rotates the day mask left by the first day's number.
_FIRST_DAY = "unix_date(date(start_time))"
_DAY_RUN_MASK = (
    f"shiftrightunsigned(-1L, 63 - least(unix_date(date(end_time)) - {_FIRST_DAY}, 63))"
)
_DAY_BITMAP = f"shiftleft({_DAY_RUN_MASK}, {_FIRST_DAY}) | shiftrightunsigned({_DAY_RUN_MASK}, -{_FIRST_DAY})"

_SUMMARY_AGGREGATES = (
    "bool_or(start_time IS NULL AND end_time IS NULL) AS is_endless",
    "max(end_time) FILTER (WHERE start_time IS NULL) AS `until`",
    "min(start_time) FILTER (WHERE end_time IS NULL) AS since",
    "min(start_time) FILTER (WHERE start_time <= end_time) AS earliest",
    "max(end_time) FILTER (WHERE start_time <= end_time) AS latest",
    f"bit_or({_DAY_BITMAP}) FILTER (WHERE start_time <= end_time) AS days",
)
_OUTER_BOUNDS = (
    "if(bool_or(is_endless OR `until` IS NOT NULL), NULL, min(least(since, earliest)))",
    "if(bool_or(is_endless OR since IS NOT NULL), NULL, max(greatest(`until`, latest)))",
)
_PREFILTER_CONDITION = """
    ts IS NOT NULL AND (
        is_endless OR ts <= `until` OR ts >= since
        OR ts >= earliest AND ts <= latest AND (shiftright(days, unix_date(date(ts))) & 1) = 1
    )
"""


def build_span_prefilter(spans: DataFrame) -> tuple[DataFrame, Column]:
    """Return a staged span summary per ``symbol``, and a filter predicate for rows joined to their summary.

    The predicate matches every ``ts`` within a span from ``start_time`` to ``end_time`` (null means unbounded), but
    allows false positives. It includes the overall bounds across all symbols as literals to enable predicate pushdown.
    """
    summaries = stage(spans.groupBy("symbol").agg(*map(expr, _SUMMARY_AGGREGATES)))
    return summaries, in_range(
        "ts", *summaries.coalesce(1).selectExpr(*_OUTER_BOUNDS).first()
    ) & expr(_PREFILTER_CONDITION)

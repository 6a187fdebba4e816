"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use epoch microseconds instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    when,
    window,
)

from tapelake.functions import ColumnOrName, as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TimestampLike = str | datetime

_EPOCH = datetime(1970, 1, 1)


def as_datetime(timestamp: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive input is assumed to be UTC."""
    value = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_literal(timestamp: TimestampLike) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal that supports Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(timestamp).isoformat(' ')}'")


def micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return call_function(
        "div", as_column(ts) - time_literal(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_micros(epoch_us: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", as_column(epoch_us), time_literal(_EPOCH))


def from_millis(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    epoch_ms = as_column(epoch_ms)
    min_ms, max_ms = (
        duration_micros(bound - _EPOCH) // MILLISECOND
        for bound in (datetime.min, datetime.max)
    )
    return from_micros(when(epoch_ms.between(min_ms, max_ms), epoch_ms) * MILLISECOND)


def floor_time(ts: ColumnOrName, width: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of ``width`` microseconds.

    This uses a tumbling window, so only one is allowed per projection and rows with null timestamps are dropped.
    """
    return window(ts, f"{width} microseconds")["start"]


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(ts).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (micros(end) - micros(start)) / SECOND


def in_range(
    ts: ColumnOrName, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Return whether the timestamp is between ``start`` and ``end``, inclusive. Either bound may be ``None``."""
    condition = lit(True)
    if start is not None:
        condition &= as_column(ts) >= time_literal(start)
    if end is not None:
        condition &= as_column(ts) <= time_literal(end)
    return condition


def in_days(
    day: ColumnOrName, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Return whether a date overlaps the time range matched by ``in_range``."""
    start_midnight = start and as_datetime(start).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    return in_range(as_column(day).cast("timestamp_ntz"), start_midnight, end)


def format_timestamp(ts: ColumnOrName, digits: int = 3) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS.fff``, with fractional seconds truncated or zero-padded to ``digits``."""
    text = as_column(ts).cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, digits, "0"))

"""Candle timeframes. Each maps timestamps to consecutive integer period indexes, and each index to a label."""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import last_day, lit, make_date, pmod, year

from tapelake.functions.numbers import floor_div
from tapelake.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    from_micros,
    utc_date,
)


@dataclass(frozen=True)
class FixedWidth:
    """Consecutive fixed-length periods, aligned to a midnight origin and labelled by their start time."""

    name: str
    width: int

    @property
    def grain(self) -> int:
        """The largest midnight-aligned bucket width that never crosses a period boundary."""
        return math.gcd(self.width, DAY)

    @property
    def anchored(self) -> bool:
        """Whether period boundaries depend on the origin date."""
        return DAY % self.width != 0

    def period(self, epoch_us: Column, origin: Column) -> Column:
        return floor_div(epoch_us - origin, self.width)

    def label(self, period: Column, origin: Column) -> Column:
        return from_micros(origin + period * self.width)


@dataclass(frozen=True)
class Weeks:
    """Whole UTC weeks, labelled by their last day. ``last_weekday`` ranges from 0 (Monday) to 6 (Sunday)."""

    name: str
    last_weekday: int
    width = 7 * DAY
    grain = DAY
    anchored = False

    @property
    def _first_label(self) -> int:
        epoch_weekday = 3
        return (self.last_weekday - epoch_weekday) * DAY

    def period(self, epoch_us: Column, origin: Column) -> Column:
        return floor_div(epoch_us - self._first_label + 6 * DAY, self.width)

    def label(self, period: Column, origin: Column) -> Column:
        return from_micros(period * self.width + self._first_label)


@dataclass(frozen=True)
class Months:
    """Calendar months, quarters or years, labelled by their first or their last day."""

    name: str
    months: int
    by_last_day: bool
    grain = DAY
    anchored = False

    @property
    def width(self) -> int:
        """An upper bound on the period length, in microseconds."""
        return self.months * 31 * DAY

    def period(self, epoch_us: Column, origin: Column) -> Column:
        day = utc_date(from_micros(epoch_us))
        return floor_div(year(day) * 12 + F.month(day) - 1, self.months)

    def label(self, period: Column, origin: Column) -> Column:
        month = period * self.months + (self.months - 1 if self.by_last_day else 0)
        first_day = make_date(
            floor_div(month, 12).cast("int"), (pmod(month, 12) + 1).cast("int"), lit(1)
        )
        return (last_day(first_day) if self.by_last_day else first_day).cast(
            "timestamp_ntz"
        )


Timeframe = FixedWidth | Weeks | Months

# Timeframe names follow pandas offset aliases, both current and legacy.
_UNITS = {
    "ms": MILLISECOND,
    "s": SECOND,
    "S": SECOND,
    "min": MINUTE,
    "T": MINUTE,
    "h": HOUR,
    "H": HOUR,
    "D": DAY,
    "d": DAY,
}
_LAST_WEEKDAYS = {
    "W-MON": 0,
    "W-TUE": 1,
    "W-WED": 2,
    "W-THU": 3,
    "W-FRI": 4,
    "W-SAT": 5,
    "W-SUN": 6,
    "W": 6,
}
_MONTHS = {
    "MS": 1,
    "ME": 1,
    "M": 1,
    "QS": 3,
    "QE": 3,
    "Q": 3,
    "YS": 12,
    "YE": 12,
    "Y": 12,
}

STANDARD_TIMEFRAMES = ("1min", "5min", "15min", "1h", "4h", "1D")


def parse_timeframe(name: str) -> Timeframe:
    """Parse a timeframe alias such as ``30s``, ``7min``, ``4h``, ``2D``, ``W``, ``MS``, ``ME``, ``QE`` or ``YS``."""
    if match := re.fullmatch(r"([1-9][0-9]*)?([A-Za-z-]+)", name):
        count, unit = int(match[1] or 1), match[2]
        if unit in _UNITS:
            return FixedWidth(name, count * _UNITS[unit])
        if count == 1 and unit in _LAST_WEEKDAYS:
            return Weeks(name, _LAST_WEEKDAYS[unit])
        if count == 1 and unit in _MONTHS:
            return Months(name, _MONTHS[unit], by_last_day=not unit.endswith("S"))
    raise ValueError(f"Unknown timeframe: {name!r}")

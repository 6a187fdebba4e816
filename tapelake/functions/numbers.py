"""Numeric predicates and floor arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod

from tapelake.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def floor_to(value: ColumnOrName, step: int | Column) -> Column:
    """Round down to a multiple of ``step``. Negative values also round toward negative infinity."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding down."""
    return call_function("div", floor_to(value, divisor), lit(divisor))

"""Numeric expressions that return null, rather than NaN, infinity or an error, when undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, col, log, sqrt, try_divide, when

ColumnOrName = Column | str

# The z-score for a two-sided 95% normal interval.
Z_95 = 1.96

VARIANCE_TRANSFORMS = ("log", "sqrt", "cbrt")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing a ``Column`` through unchanged."""
    return col(column) if isinstance(column, str) else column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if it is finite, otherwise null."""
    return finite_or_null(try_divide(numerator, denominator))


def growth(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the relative change from ``old`` to ``new``."""
    return safe_divide(new, old) - 1


def log_growth(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``log(new / old)`` if both are positive, otherwise null."""
    return log(safe_divide(positive_or_null(new), old))


def stabilized(value: ColumnOrName, kind: str) -> Column:
    """Apply a variance-stabilizing log or root transform, returning null outside its domain."""
    value = as_column(value)
    if kind == "log":
        return log(value)
    if kind == "sqrt":
        return when(value >= 0, sqrt(value))
    if kind == "cbrt":
        return cbrt(value)
    raise ValueError(f"kind must be one of {VARIANCE_TRANSFORMS}, not {kind!r}")

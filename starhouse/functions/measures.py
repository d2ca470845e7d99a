"""Arithmetic on measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null if either operand is null or the divisor is 0."""
    return try_divide(dividend, divisor)


def total(measure: Column | str) -> Column:
    """Sum a measure, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(measure), lit(0))


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change, or null unless the previous value is positive."""
    return when(previous > 0, safe_divide(current - previous, previous))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)

"""Arithmetic helpers that avoid the rounding and truncation of Spark's built-in operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def exact_mean(column: str) -> Column:
    """Average a decimal column using its exact sum. ``avg`` adds only four digits of scale."""
    return safe_divide(F.sum(column), F.count(column))


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))

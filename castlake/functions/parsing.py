"""Strict string parsers that return null unless the entire string is valid for the target type.

Spark's casts are lenient: they accept ``2020`` as a date and `` 7`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

INTEGER = r"-?[0-9]++"
PLAIN_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Magnitudes below this round to zero at every supported decimal scale.
_ZERO_THRESHOLD = 1e-40


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date in year 1 or later."""
    return F.when(_matches_pattern(text, ISO_DATE), text.try_cast("date"))


def parse_decimal(
    text: Column, dtype: DecimalType, pattern: str = JSON_NUMBER
) -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale. Overflow returns null."""
    # Treat tiny values as zero: rounding 1e-999999999 as a decimal would process a billion digits.
    near_zero = F.abs(text.try_cast("double")) < _ZERO_THRESHOLD
    return F.when(
        _matches_pattern(text, pattern),
        F.when(near_zero, "0").otherwise(text).try_cast(dtype),
    )


def parse_as(
    text: Column, dtype: DataType, number_pattern: str = JSON_NUMBER
) -> Column:
    """Parse a string column as the given data type."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DateType):
        return parse_iso_date(text)
    if isinstance(dtype, DecimalType):
        return parse_decimal(text, dtype, number_pattern)
    if isinstance(dtype, IntegralType):
        return F.when(_matches_pattern(text, INTEGER), text.try_cast(dtype))
    raise TypeError(f"no strict conversion from text to {dtype.simpleString()}")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")

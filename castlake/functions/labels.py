"""Map scores and codes to labels."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from castlake.functions.sql_text import identifier, quote_literal

Bands = Sequence[tuple[Decimal, str]]

# Minimum score for each band, in descending order. All other scores get DEFAULT_BAND.
SCORE_BANDS: Bands = (
    (Decimal("4.5"), "Excellent"),
    (Decimal("4.0"), "Good"),
    (Decimal("3.0"), "Average"),
)
DEFAULT_BAND = "Poor"

# Status codes for a film's listing at an outlet.
STATUS_NAMES = {"A": "Active", "I": "Inactive", "P": "Pending"}


def rating_category_sql(
    column: str = "user_rating", bands: Bands = SCORE_BANDS, default: str = DEFAULT_BAND
) -> str:
    """Return the SQL expression for :func:`rating_category`, for use in view definitions."""
    cases = " ".join(
        f"WHEN {identifier(column)} >= {min_score} THEN {quote_literal(label)}"
        for min_score, label in bands
    )
    return f"CASE {cases} ELSE {quote_literal(default)} END"


def rating_category(
    column: str = "user_rating", bands: Bands = SCORE_BANDS, default: str = DEFAULT_BAND
) -> Column:
    """Label a score with the first band whose minimum it meets. Null scores get ``default``."""
    return F.expr(rating_category_sql(column, bands, default))


def map_codes(code: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``code`` in ``mapping``, returning null if there is no exact match."""
    cases = [F.when(code == key, value) for key, value in mapping.items()]
    return F.coalesce(*cases) if cases else F.lit(None).cast("string")

"""Text normalization for comparing strings that differ in case or spacing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim spaces. Empty results become null so that they never match."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def clean_name(text: Column | str) -> Column:
    """Collapse spaces and apply :func:`normalize_text`, keeping accents and other whitespace."""
    return normalize_text(F.regexp_replace(text, " {2,}", " "))

"""Encode and decode rows in the tab-separated text format used by SQL ``COPY`` statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Field delimiter, null marker and escape sequences. Escaped backslashes are handled separately.
SEPARATOR = "\t"
NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_BACKSLASH = "\\"


def encode_line(schema: StructType) -> Column:
    """Encode the schema's columns as a single line without a trailing newline."""
    fields = [
        (
            _escape(F.col(field.name))
            if isinstance(field.dataType, StringType)
            else F.col(field.name).cast("string")
        )
        for field in schema
    ]
    return F.array_join(F.array(*fields), SEPARATOR, NULL)


def decode_line(line: Column) -> Column:
    """Decode a line into an array of strings, preserving empty fields and unknown escapes."""
    fields = F.split(line, SEPARATOR)
    return F.when(line.contains(_BACKSLASH), F.transform(fields, _decode)).otherwise(
        fields
    )


def _decode(field: Column) -> Column:
    # Split on escaped backslashes first so the second backslash cannot start an escape sequence.
    segments = F.transform(F.split(field, r"\\\\"), _unescape)
    return F.when(field != NULL, F.array_join(segments, _BACKSLASH))


def _escape(text: Column) -> Column:
    for character, escape in {_BACKSLASH: 2 * _BACKSLASH, **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text

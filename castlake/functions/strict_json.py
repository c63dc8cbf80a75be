"""Parse a string as exactly one JSON object, preserving the details needed for validation.

``from_json`` alone ignores trailing content, cannot distinguish null from a missing key or ``1``
from ``"1"``, and converts numbers via double. To avoid this, every scalar is first rewritten as a
tagged string, with unquoted tokens placed before a pipe and string contents after it::

    {"price": 1.10, "rating": "R", "title": null}
    {"|price": "1.10|", "|rating": "|R", "|title": "null|"}

The rewrite keeps valid JSON valid and invalid JSON invalid. The object is then parsed as the first
element of an array, followed by an end sentinel. The sentinel's key has no pipe, so no payload can
forge it, and it is the second element only if the object has no trailing content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from castlake.functions.parsing import JSON_NUMBER
from castlake.functions.sql_text import identifier

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Skip unquoted tokens followed by a colon, since quoting them would turn them into valid keys.
_SCALAR = rf'"({_STRING_CONTENT})"?|(?<![0-9])({JSON_NUMBER}|true|false|null)(?!\s*+:)'
_TAGGED_SCALAR = rf'"([^"|]++)\|"|(")\|({_STRING_CONTENT}")'
_END_SENTINEL = "end"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_fields(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Extract the top-level ``keys`` as string columns, and add ``is_object`` and ``has``.

    Each column holds the contents of a JSON string, null for a JSON null or missing key, or the
    JSON text of any other value. Duplicate keys resolve to the last value. ``has`` is a struct
    with one field per key, which is null only if that key is missing.
    """
    schema = StructType([StructField(f"|{key}", StringType()) for key in keys])
    tagged = [f"json_object.{identifier(f'|{key}')}" for key in keys]
    aliased = [f"{value} AS {identifier(key)}" for key, value in zip(keys, tagged)]
    # Use one lambda for all keys to keep the generated code small enough for the JVM to compile.
    values = F.transform(F.expr(f"array({', '.join(tagged)})"), _json_text)
    return (
        _with_parsed_object(df, column, schema.add(_END_SENTINEL, StringType()))
        .withColumns({"texts": values, "has": F.expr(f"struct({', '.join(aliased)})")})
        .selectExpr(
            "*", *(f"texts[{i}] AS {identifier(key)}" for i, key in enumerate(keys))
        )
        .drop("json_object", "texts")
    )


def explode_json_keys(df: DataFrame, column: str) -> DataFrame:
    """Explode each valid object into one row per distinct top-level ``key_name``.

    ``json_type`` is the type of the key's last value: ``string``, ``number``, ``boolean``,
    ``null``, ``array`` or ``object``.
    """
    parsed_df = _with_parsed_object(df, column, MapType(StringType(), StringType()))
    entries = F.when(F.col("is_object"), F.reverse(F.map_entries("json_object")))
    entries_df = parsed_df.select(*df.columns, entries.alias("entries"))
    keys = F.col("entries.key")
    deduplicated = F.filter(
        "entries", lambda entry, i: F.array_position(keys, entry.key) == i + 1
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    exploded_df = entries_df.select(
        *df.columns,
        F.inline(F.when(has_duplicates, deduplicated).otherwise(F.col("entries"))),
    )
    return exploded_df.select(
        *df.columns,
        F.substr("key", F.lit(2)).alias("key_name"),
        _json_type(F.col("value")).alias("json_type"),
    )


def is_empty_object(payload: Column) -> Column:
    """Check whether ``payload`` is an empty object, assuming it is a valid JSON object."""
    return payload.rlike(r"\A\s*+\{\s*+\}")


def _json_text(tagged: Column) -> Column:
    return (
        F.when(tagged.startswith("|"), F.substr(tagged, F.lit(2)))
        .when(tagged == "null|", None)
        .when(tagged.endswith("|"), F.substring_index(tagged, "|", 1))
        .otherwise(F.regexp_replace(tagged, _TAGGED_SCALAR, "$1$2$3"))
    )


def _json_type(tagged: Column) -> Column:
    first_char = F.substring(tagged, 1, 1)
    return (
        F.when(first_char == "|", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _with_parsed_object(df: DataFrame, column: str, dtype: DataType) -> DataFrame:
    tagged = F.regexp_replace(column, _SCALAR, '"$2|$1"')
    document = F.concat(
        F.lit('{"items":['), tagged, F.lit(f',{{"{_END_SENTINEL}":"."}}]}}')
    )
    schema = StructType().add("items", ArrayType(dtype)).add("corrupt", StringType())
    items = F.col("parsed.items")
    is_object = (
        F.col("parsed.corrupt").isNull() & F.get(items, 1)[_END_SENTINEL].isNotNull()
    )
    return (
        df.withColumn("parsed", F.from_json(document, schema, _OPTIONS))
        .withColumns({"is_object": is_object, "json_object": F.get(items, 0)})
        .drop("parsed")
    )

"""Table constraint validation for DataFrames.

Validation never drops or raises on an invalid row. A row that violates a constraint is tagged with
a ``reason`` and the offending ``field``. Only the first violation is recorded, so chain operators
in order of precedence. Rows whose reason is still null at the end are accepted.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from castlake.functions.parsing import JSON_NUMBER, parse_as
from castlake.functions.sql_text import quote_literal
from castlake.operators.joins import join_summary
from castlake.operators.ordering import SlicedWindow, row_number
from castlake.schema import TableSpec

REJECTION_COLUMNS = ("reason", "field")


class Rule(NamedTuple):
    """Rejects a row with this reason and field if ``broken`` is true. A null condition passes."""

    reason: str
    field: str | None
    broken: Column


def conform_types(
    df: DataFrame, types: Mapping[str, DataType], number_pattern: str = JSON_NUMBER
) -> tuple[DataFrame, list[Rule]]:
    """Strictly parse string columns and return the result with rules that reject parse failures.

    Date errors take precedence over number errors. Null inputs stay null and violate no rule.
    """
    casts = {name: dtype for name, dtype in types.items() if dtype != StringType()}
    not_null_flags = {f"_{name}_given": F.isnotnull(name) for name in casts}
    parsed = {
        name: parse_as(F.col(name), dtype, number_pattern)
        for name, dtype in casts.items()
    }
    rules = [
        Rule(
            "invalid_date" if dtype == DateType() else "invalid_number",
            name,
            F.col(f"_{name}_given") & F.isnull(name),
        )
        for name, dtype in sorted(casts.items(), key=lambda item: item[1] != DateType())
    ]
    return df.withColumns({**not_null_flags, **parsed}), rules


def length_rules(limits: Mapping[str, int]) -> list[Rule]:
    """Build maximum-length rules.

    As in standard SQL, trailing spaces do not count; :func:`truncate_to_limits` removes the excess.
    """
    return [
        Rule("too_long", name, F.length(F.rtrim(name)) > limit)
        for name, limit in limits.items()
    ]


def not_null_rules(columns: Iterable[str]) -> list[Rule]:
    return [Rule("not_null", name, F.isnull(name)) for name in columns]


def range_rules(ranges: Mapping[str, tuple[int, int]]) -> list[Rule]:
    return [
        Rule("check", name, ~F.col(name).between(*bounds))
        for name, bounds in ranges.items()
    ]


def row_rules(spec: TableSpec) -> list[Rule]:
    """Return a table's row-level constraints in order of precedence."""
    return (
        length_rules(spec.max_length)
        + not_null_rules(spec.mandatory)
        + range_rules(spec.ranges)
    )


def truncate_to_limits(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Remove excess trailing spaces from rows that passed :func:`length_rules`."""
    return df.withColumns(
        {name: F.substring(name, 1, limit) for name, limit in limits.items()}
    )


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tag each row with the first rule it violates, preserving any existing rejection."""
    if "reason" not in df.columns:
        df = df.withColumns(
            dict.fromkeys(REJECTION_COLUMNS, F.lit(None).cast("string"))
        )
    rejection = F.when(F.isnotnull("reason"), F.array(*REJECTION_COLUMNS))
    for reason, field, violated in rules:
        rejection = rejection.when(
            violated, F.expr(f"array({quote_literal(reason)}, {quote_literal(field)})")
        )
    columns = {
        name: F.get("_verdict", index) for index, name in enumerate(REJECTION_COLUMNS)
    }
    return df.withColumn("_verdict", rejection).withColumns(columns).drop("_verdict")


def enforce_foreign_key(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    order_by: str | None = None,
) -> DataFrame:
    """Reject rows as ``foreign_key`` if their non-null ``column`` has no match in ``parent_df``.

    Parent keys must be unique. If ``order_by`` names a column of both DataFrames, rows cannot
    reference a parent ordered after them. A parent with a null ``order_by`` is valid for all rows.
    """
    valid_from = F.col(order_by) if order_by else F.lit(None).cast("bigint")
    parent_keys = parent_df.select(
        F.col(parent_column).alias("_parent"), valid_from.alias("_since")
    )
    is_orphan = F.isnotnull(column) & F.isnull("_parent")
    if order_by:
        is_orphan |= F.col("_since") > F.col(order_by)
    joined = df.join(parent_keys, F.col(column) == F.col("_parent"), "left")
    return apply_rules(joined, [Rule("foreign_key", column, is_orphan)]).drop(
        "_parent", "_since"
    )


def enforce_primary_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Reject rows as ``duplicate_key`` if their key appears in ``existing_df`` or an earlier row.

    Already rejected rows do not count towards duplicates. Only duplicate keys are joined back.
    """
    df = apply_rules(df, [])
    all_keys = accepted(df).select(*keys, order_by, F.lit(False).alias("_stored"))
    if existing_df is not None:
        all_keys = all_keys.union(existing_df.select(*keys, F.lit(None), F.lit(True)))
    duplicate_keys = (
        all_keys.groupBy(*keys)
        .agg(
            F.count("*").alias("_claims"),
            F.bool_or("_stored").alias("_stored"),
            F.min(order_by).alias("_first"),
        )
        .filter(F.col("_claims") > 1)
    )
    is_duplicate = F.col("_stored") | (F.col(order_by) > F.col("_first"))
    joined = join_summary(df, duplicate_keys, keys, "left")
    return apply_rules(
        joined, [Rule("duplicate_key", ",".join(keys), is_duplicate)]
    ).select(df.columns)


def assign_keys(
    df: DataFrame, key: str, order_by: str, after: int = 0, row_count: int | None = None
) -> DataFrame:
    """Assign sequential ``key`` values from ``after`` + 1, sorted by the unique ``order_by``."""
    numbered = SlicedWindow(df, [], [order_by], row_count).apply(
        df, _number=row_number()
    )
    return numbered.withColumn(key, F.col("_number") + after).drop("_number")


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("reason")).drop(*REJECTION_COLUMNS)


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("reason"))

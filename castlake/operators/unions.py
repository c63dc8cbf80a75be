"""Union helpers. Duplicate rows are always preserved."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables by column name, prepending a column with each row's source table."""
    return union_all(_label_tables(tables, label_col))


def union_shards(
    shards: Mapping[str, DataFrame], label_col: str = "shard"
) -> DataFrame:
    """Union shards with compatible schemas by position, using the first shard's column names."""
    return reduce(lambda acc, df: acc.union(df), _label_tables(shards, label_col))


def _label_tables(tables: Mapping[str, DataFrame], label_col: str) -> list[DataFrame]:
    return [df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()]

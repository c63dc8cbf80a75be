"""Per-key aggregations. All except ``string_aggregate`` reduce data map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    values = F.struct(*(column for column in df.columns if column not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("latest")
    )
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with their 1-based rank in ``place``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit on the map
    side too, so each task shuffles at most ``limit`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def count_per_key(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(output_column))


def string_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_column: str,
    separator: str = ", ",
) -> DataFrame:
    """Concatenate each key's strings in code point order, keeping duplicates.

    Returns null for a key with no non-null strings. All strings for a key must fit in one row.
    """
    sorted_values = F.sort_array(F.collect_list(column))
    concatenated = F.when(F.count(column) > 0, F.array_join(sorted_values, separator))
    return df.groupBy(*keys).agg(concatenated.alias(output_column))


def sum_metrics(
    df: DataFrame, keys: Sequence[Column | str], metrics: Sequence[str]
) -> DataFrame:
    """Return the exact sum of each metric per key as ``total_<metric>``."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(f"total_{name}") for name in metrics)
    )

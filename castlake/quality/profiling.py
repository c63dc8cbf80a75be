"""Table profiling: exact statistics, and cheaper alternatives that shuffle only summaries."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from castlake.functions.sql_text import identifier
from castlake.operators.grouping import count_per_key
from castlake.operators.unions import stack_tables, union_all

# 2 ** 15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15
_UNIQUE_SHARE, _UNIQUE_SLACK = 0.95, 2

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_SKETCH_GROUPS = 1_000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts, min/max as strings and max length per column."""
    return stack_tables({name: _profile(df) for name, df in tables.items()})


def approx_distinct_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's non-null and approximate distinct counts, and flag candidate keys."""

    def build_sketch(name: str) -> Column:
        # Hashing lets the sketch accept any type, and empty strings, which it would otherwise skip.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )

    estimate = F.least(F.hll_sketch_estimate("sketch"), "filled_rows").alias(
        "distinct_estimate"
    )
    maybe_unique = F.expr(
        f"distinct_estimate >= filled_rows * {_UNIQUE_SHARE} - {_UNIQUE_SLACK}"
    )
    return (
        _sketch_columns(tables, build_sketch, F.hll_union_agg("sketch"))
        .select("table_name", "column_name", "filled_rows", estimate)
        .withColumn("maybe_unique", maybe_unique)
    )


def approx_hot_keys(
    tables: Mapping[str, DataFrame], threshold: float = 0.01
) -> DataFrame:
    """Find the values in each 64-bit column whose fraction of non-null rows exceeds ``threshold``.

    Values below half the threshold are never reported. The counts come from a frequent-items
    sketch, sized so that its worst-case error is far below the gap between the two bounds.
    """
    top_k = math.ceil(2 / threshold)
    max_items = 20 * top_k

    def build_sketch(name: str) -> Column:
        return F.expr(f"approx_top_k_accumulate({identifier(name)}, {max_items})")

    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        _sketch_columns(
            tables, build_sketch, F.expr(f"approx_top_k_combine(sketch, {max_items})")
        )
        .select("*", F.inline(frequent_items).alias("key_value", "row_estimate"))
        .filter(F.isnotnull("key_value"))
        .filter(F.col("row_estimate") > F.col("filled_rows") * threshold * 0.75)
        .select("table_name", "column_name", "key_value", "filled_rows", "row_estimate")
    )


def price_quantiles(
    films: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank price percentiles and the non-null price count for each key.

    Prices have five digits of precision, so a count per price is an exact, bounded-size histogram.
    """
    counts = count_per_key(
        films.filter(F.isnotnull("price")), [*keys, "price"], "films"
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "price_count": F.sum("films").over(window),
            "at_or_below": F.sum("films").over(window.orderBy("price")),
        }
    )
    return (
        cumulative_counts.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter("at_or_below * 100 >= price_count * percentile")
        .groupBy(*keys, "percentile", "price_count")
        .agg(F.min("price").alias("price_estimate"))
    )


def _sketch_columns(
    tables: Mapping[str, DataFrame],
    build_sketch: Callable[[str], Column],
    merge_expr: Column,
) -> DataFrame:
    """Compute each column's ``filled_rows`` and ``sketch`` in a single scan per table."""

    def build_partial_sketches(df: DataFrame) -> DataFrame:
        # Add an all-null row so that an empty table still yields a group. Counts are unaffected.
        padded = union_all([df, df.sparkSession.range(0, 1, 1, 1).drop("id")])
        groups = padded.withColumn("_group", F.spark_partition_id() % _SKETCH_GROUPS)
        metrics = {
            name: [
                F.count(name).alias("filled_rows"),
                build_sketch(name).alias("sketch"),
            ]
            for name in df.columns
        }
        return _per_column(groups.groupBy("_group"), metrics)

    return (
        stack_tables(
            {table: build_partial_sketches(df) for table, df in tables.items()}
        )
        .groupBy("table_name", "column_name")
        .agg(F.sum("filled_rows").alias("filled_rows"), merge_expr.alias("sketch"))
    )


def _profile(df: DataFrame) -> DataFrame:
    """Compute value counts for every column in one scan, then derive all metrics from them."""
    columns = df.columns
    grouped = df.groupingSets([[name] for name in columns], *columns)
    value_counts = grouped.agg(F.count("*").alias("_rows"))
    row_count = F.coalesce(F.expr(f"sum(_rows) DIV {len(columns)}"), F.lit(0))

    def build_metrics(name: str) -> list[Column]:
        non_null_count = F.coalesce(
            F.sum(F.when(F.isnotnull(name), F.col("_rows"))), F.lit(0)
        )
        is_string = df.schema[name].dataType == StringType()
        return [
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            F.count(name).alias("distinct_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
            (F.max(F.length(name)) if is_string else F.lit(None).cast("int")).alias(
                "max_length"
            ),
        ]

    return _per_column(value_counts, {name: build_metrics(name) for name in columns})


def _per_column(
    df: DataFrame | GroupedData, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute every column's aggregates in one pass and unpivot them to one row per column."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *aggs)
        for name, aggs in metrics.items()
    ]
    return df.agg(F.array(*structs).alias("figures")).select(F.inline("figures"))

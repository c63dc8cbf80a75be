"""Data quality checks. Each returns its failures, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.operators.grouping import count_per_key
from castlake.operators.joins import join_summary


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def status_from_failures(failures: Column) -> Column:
    """Map a failure count to ``pass`` if zero, ``fail`` if positive, or ``error`` if null."""
    return F.when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    null_columns = matching_condition_names({name: F.isnull(name) for name in columns})
    return df.withColumn("column_name", F.explode(null_columns))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``row_count``."""
    counts = count_per_key(df.filter(F.isnotnull(column)), [column], "row_count")
    return counts.filter(F.col("row_count") > 1)


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null orphaned key as ``missing_key``, with its row count as ``failures``.

    Rows are aggregated before the join to avoid skew from hot keys.
    """
    keys = child_df.select(F.col(column).alias("missing_key")).dropna()
    parent_keys = parent_df.select(F.col(parent_column).alias("missing_key"))
    return count_per_key(keys, ["missing_key"], "failures").join(
        parent_keys, "missing_key", "left_anti"
    )


def check_equal_rowcount(
    source: DataFrame, dest: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare row counts overall or per group, with the absolute difference as ``failures``."""
    combined = source.select(*by, F.lit(True).alias("is_source")).union(
        dest.select(*by, F.lit(False))
    )
    counts = combined.groupBy(*by).agg(
        F.count_if("is_source").alias("source_rows"),
        F.count_if(~F.col("is_source")).alias("dest_rows"),
    )
    failures = F.abs(F.col("source_rows") - F.col("dest_rows"))
    return counts.withColumns(
        {"failures": failures, "status": status_from_failures(failures)}
    )


def failed_tests(df: DataFrame, not_null: Sequence[str], unique: str) -> DataFrame:
    """Add a ``failed_tests`` array to each row. All rows sharing a value fail the unique test."""
    duplicates = check_unique(df, unique).select(unique, F.lit(True).alias("_repeated"))
    tests = {f"{name}_not_null": F.isnull(name) for name in not_null}
    tests[f"{unique}_unique"] = F.col("_repeated")
    flagged = join_summary(df, duplicates, [unique], "left")
    return flagged.select(
        *df.columns, matching_condition_names(tests).alias("failed_tests")
    )

"""Detect drift between a source table and its replica."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.numbers import floor_to_multiple
from castlake.operators.checks import matching_condition_names


def reconcile_rows(
    source: DataFrame, dest: DataFrame, key: str, write_order: str = "row_no"
) -> DataFrame:
    """Return mismatched keys, comparing ``source`` with the latest row per key in ``dest``.

    ``status`` is ``missing``, ``extra``, ``changed`` or ``repeated``, whichever applies first.
    """
    value_columns = [name for name in source.columns if name != key]
    latest_dest = (
        dest.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*value_columns), write_order).alias("copy"),
            F.count("*").alias("rows"),
        )
    )
    joined = source.select(key, F.struct(*value_columns).alias("original")).join(
        latest_dest, key, "full"
    )
    source_row = F.col("original")
    dest_row = F.col("copy")
    changed_columns = matching_condition_names(
        {name: ~source_row[name].eqNullSafe(dest_row[name]) for name in value_columns}
    )
    status = (
        F.when(dest_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .when(source_row != dest_row, "changed")
        .when(F.col("rows") > 1, "repeated")
    )
    return joined.select(
        key,
        status.alias("status"),
        F.coalesce("rows", F.lit(0)).alias("dest_rows"),
        F.when(source_row != dest_row, F.array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
    ).filter(F.isnotnull("status"))


def reconcile_key_ranges(
    source: DataFrame, dest: DataFrame, key: str, range_size: int = 100
) -> DataFrame:
    """Check whether the tables match, including duplicates, per range of ``range_size`` keys.

    Each side is reduced to a row count and the sum of its 128-bit row fingerprints. The sums are
    aggregated map-side, so one small row per range is shuffled instead of the full tables.
    """
    hashes = {f"sum_{seed}": _fingerprint(source.columns, seed) for seed in (1, 2)}

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            floor_to_multiple(F.col(key), range_size).alias("range_start"),
            F.lit(sign).alias("sign"),
            *((row_hash * sign).alias(name) for name, row_hash in hashes.items()),
        )

    zero_sum_checks = [F.sum(name) == 0 for name in ("sign", *hashes)]
    return (
        select_signed_hashes(source, 1)
        .union(select_signed_hashes(dest, -1))
        .groupBy("range_start")
        .agg(
            F.count_if(F.col("sign") > 0).alias("source_rows"),
            F.count_if(F.col("sign") < 0).alias("dest_rows"),
            F.least(*zero_sum_checks).alias("in_sync"),
        )
    )


def _fingerprint(columns: list[str], seed: int) -> Column:
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    null_flags = [F.isnull(name) for name in columns]
    return F.xxhash64(F.lit(seed), *null_flags, *columns).cast("decimal(20,0)")

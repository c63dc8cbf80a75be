"""Skew-resistant joins that spread the rows of a hot key across many tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.execution import cached
from castlake.functions.sql_text import identifier
from castlake.session import shuffle_partitions

# Target rows per salted block of a key, for many-to-many and many-to-one joins respectively.
BLOCK_ROWS = 500
LOOKUP_BLOCK_ROWS = 20_000
_BLOCKS_PER_PARTITION = 4

# Maximum rows of 64-bit keys to push down as an IN filter, and to broadcast, respectively.
MAX_LISTED_KEYS = 2_000
MAX_BROADCAST_KEYS = 500_000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate over the same keys.

    Spark splits a skewed join partition only if both sides come straight from a shuffle. An
    aggregate is already partitioned by its keys, so it gets no such shuffle, and all rows of the
    hot key would go to one task. Rebalancing the smaller ``summary`` side restores that shuffle.
    Spark still decides whether to broadcast based on the summary's runtime size.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def join_with_salting(
    rows: DataFrame, summary: DataFrame, key: str, size: str
) -> DataFrame:
    """Join rows to a summary with one row per ``key`` and that key's row count in ``size``.

    Narrow rows with the same key compress so well that Spark assigns many millions to one task.
    To avoid this, the few hot keys use a broadcast join and only the remaining rows are shuffled.
    Both inputs are read more than once, so they should be materialized.
    """
    hot_keys = F.broadcast(summary.filter(F.col(size) > LOOKUP_BLOCK_ROWS))
    non_skewed = rows.join(hot_keys, key, "left_anti")
    return rows.join(hot_keys, key).unionByName(non_skewed.join(summary, key))


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Prefilter ``rows`` for a join on the integer keys in ``keys_df``; non-matches may remain.

    Small key sets become IN filters, letting the scan skip partitions, files and pages. Larger
    sets, up to ``MAX_BROADCAST_KEYS``, use a broadcast semi join. Both keep the subsequent join
    from shuffling the whole table. Pass ``key_count``, if known, to avoid measuring ``keys_df``.
    """
    key_rows = (
        None
        if (key_count or 0) > MAX_LISTED_KEYS
        else keys_df.take(MAX_LISTED_KEYS + 1)
    )
    if key_rows is not None and len(key_rows) <= MAX_LISTED_KEYS:
        for column in keys_df.columns:
            literals = {
                f"{row[column]:d}L" for row in key_rows if row[column] is not None
            }
            rows = rows.filter(
                f"{identifier(column)} IN ({', '.join(sorted(literals)) or 'NULL'})"
            )
    elif (key_count or keys_df.count()) <= MAX_BROADCAST_KEYS:
        rows = rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return rows


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, size: str) -> DataFrame:
    """Perform a salted many-to-many join on ``key``.

    Both sides must hold the same approximate row count per key in ``size``. AQE detects skew by
    input size, so it misses a key whose few thousand rows produce millions. The left rows of such
    a key are salted into blocks, and the right rows are replicated to each block.
    """
    salted = _salt_rows(left, key, size, BLOCK_ROWS)
    return salted.join(
        _replicate_across_blocks(right, size, BLOCK_ROWS), [key, size, "_block"]
    ).drop("_block")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, size: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``rows`` to a lookup table with one row per ``key``.

    The rows are partitioned and cached once, so each call shuffles only the lookup table. Both
    sides must hold the key's row count in ``size``, which is used to salt hot keys into blocks.
    """

    def join_lookup(lookup_df: DataFrame) -> DataFrame:
        replicated = _replicate_across_blocks(lookup_df, size, LOOKUP_BLOCK_ROWS).hint(
            "merge"
        )
        return salted.join(replicated, [key, size, "_block"]).drop("_block")

    sorted_rows = _salt_rows(rows, key, size, LOOKUP_BLOCK_ROWS).sortWithinPartitions(
        key, size, "_block"
    )
    with cached(sorted_rows) as salted:
        # The planner only sees a cache's partitioning once the cache is materialized.
        salted.count()
        yield join_lookup


def bridge_left_join(
    left: DataFrame, bridge: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left join through a many-to-many bridge table, keeping unlinked rows and unmatched links.

    The narrow bridge is joined to ``right`` first. Spark cannot split a hot key on the right of an
    outer join, so ``left`` is inner joined to its links and then unioned with its unlinked rows.
    """
    linked = left.join(bridge.join(right, right_key, "left"), left_key)
    unlinked = left.join(bridge.select(left_key).distinct(), left_key, "left_anti")
    return linked.unionByName(unlinked, allowMissingColumns=True)


def _salt_rows(rows: DataFrame, key: str, size: str, rows_per_block: int) -> DataFrame:
    salt = F.pmod(F.xxhash64(*rows.columns), _block_count(rows, size, rows_per_block))
    num_partitions = shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_block", salt).repartition(
        num_partitions, key, size, "_block"
    )


def _replicate_across_blocks(
    rows: DataFrame, size: str, rows_per_block: int
) -> DataFrame:
    last_block = _block_count(rows, size, rows_per_block) - 1
    return rows.withColumn("_block", F.explode(F.sequence(F.lit(0), last_block)))


def _block_count(rows: DataFrame, size: str, rows_per_block: int) -> Column:
    """Return a key's block count, capped at a few per shuffle partition; past that, blocks grow."""
    max_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return F.least(F.ceil(F.col(size) / rows_per_block), F.lit(max_blocks))

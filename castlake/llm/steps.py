"""Spark helpers shared by several operators: checkpointing results and exploding large ranges."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.session import shuffle_partitions
from castlake.sources.scratch import Scratch

CheckpointFn = Callable[[DataFrame], DataFrame]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STRETCH = 1024


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared storage until the context exits.

    A checkpointed result no longer needs its shuffle files, so eager shuffle cleanup is enabled.
    """
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch.materialize
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def explode_range_distributed(
    df: DataFrame, name: str, start: Column, end: Column, *keys: str
) -> DataFrame:
    """Explode ``range(start, end)`` into column ``name`` for each row. The range must not be empty.

    Large ranges are split into chunks, which are repartitioned by ``keys`` and chunk start.
    """
    chunk_starts = F.explode(F.sequence(start, end - 1, F.lit(_STRETCH)))
    n_partitions = shuffle_partitions(df.sparkSession)
    chunk_start = F.col(name)
    chunks = df.withColumn(name, chunk_starts).repartition(n_partitions, *keys, name)
    chunk_values = F.sequence(chunk_start, F.least(chunk_start + _STRETCH, end) - 1)
    return chunks.withColumn(name, F.explode(chunk_values))

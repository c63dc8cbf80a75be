"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from castlake.session import is_local
from castlake.sources.files import Folder

_PART = "_part"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="castlake-"))
    return sc.getCheckpointDir()


class Scratch:
    """A new temporary folder under the shared checkpoint directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, label: str = "steps"):
        self.spark = spark
        parent = Folder(spark, checkpoint_folder(spark))
        self.path, self._remove = parent.make_temporary(f"castlake-{label}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Truncate the lineage of ``rows`` by writing them to Parquet and reading them back.

        Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column
        pruning downstream.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def materialize_parts(
        self, rows: DataFrame, partition: Column, values: Collection[str]
    ) -> dict[str, DataFrame]:
        """Materialize ``rows`` in one pass and return a partition-pruned DataFrame per value.

        The ``partition`` expression assigns each row to one of ``values``.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        labelled_df = rows.withColumn(_PART, partition)
        with _concurrent_output_writers(rows.sparkSession, len(values)):
            labelled_df.write.partitionBy(_PART).parquet(path)
        stored_df = self.spark.read.schema(labelled_df.schema).parquet(path)
        return {
            value: stored_df.filter(stored_df[_PART] == value).drop(_PART)
            for value in values
        }


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new :class:`Scratch` folder that is deleted on application exit."""
    return Scratch(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Run :meth:`Scratch.materialize`, keeping the files until the application exits."""
    return Scratch(rows.sparkSession).materialize(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Run :meth:`Scratch.materialize`, deleting the files when the ``with`` block exits."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.materialize(rows)


@contextmanager
def _concurrent_output_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to ``folders`` output partitions concurrently to avoid a sort."""
    previous_limit = spark.conf.get(_OPEN_FILES)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_OPEN_FILES, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, previous_limit)

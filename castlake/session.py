"""SparkSession setup with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached DataFrames, as it does for any other shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A streaming query reuses about a hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column takes several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("castlake").config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose one.

    If the setting is unset, a local session uses one partition per core instead of Spark's 200.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")

"""Shared streaming utilities: the file source, the ``foreachBatch`` sink and log replay."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from castlake.session import SHUFFLE_PARTITIONS, shuffle_partitions
from castlake.sources.files import Folder
from castlake.sources.scratch import Scratch, scratch_folder
from castlake.sources.warehouse import Warehouse

# State never expires, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_REPLAY_INTERVAL = "100 milliseconds"


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream files as they arrive in a folder. JSON that does not fit the schema fails the query."""
    return spark.readStream.load(folder, file_format, schema, mode="FAILFAST")


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its name.

    A batch may be redelivered after a restart. It keeps its name, so writes keyed on that name are
    idempotent. The checkpoint is stored alongside the tables. Without a trigger ``interval`` such
    as ``"30 seconds"``, the query stops after processing the available data.

    For a ``stateful`` stream, each batch is first materialized to scratch space. This updates the
    state exactly once, regardless of how ``process_batch`` uses the rows. It also detaches the rows
    from the streaming session, where Spark disables adaptive execution and thus skew handling.
    """
    spark = warehouse.spark

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new checkpoint does not reuse batch names.
        batch_name = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        with Scratch(spark) as scratch:
            process_batch(
                scratch.materialize(batch_df) if stateful else batch_df, batch_name
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_settings(stream.sparkSession):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .foreachBatch(handle_batch)
            .trigger(**trigger)
            .start()
        )


def replay(
    batches: Sequence[DataFrame], start_query: Callable[..., StreamingQuery]
) -> None:
    """Replay stored batches through the job started by ``start_query(stream, interval=...)``.

    Each batch is moved into the input folder atomically once the job has caught up, so it forms one
    micro-batch and stays in order regardless of its file count. Halfway through, the job is stopped
    and restarted from its checkpoint.
    """
    spark = batches[0].sparkSession
    schema = batches[0].schema
    folder = Folder(spark, scratch_folder(spark, "replay"))
    indexed_batches = list(enumerate(batches))
    midpoint = (len(batches) + 1) // 2
    for run_batches in (indexed_batches[:midpoint], indexed_batches[midpoint:]):
        stream = read_file_stream(spark, f"{folder.path}/inbox/*", schema)
        query = start_query(stream, interval=_REPLAY_INTERVAL)
        try:
            for index, batch_df in run_batches:
                batch_df.write.parquet(f"{folder.path}/next")
                folder.move("next", f"inbox/{index}")
                query.processAllAvailable()
        finally:
            query.stop()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings, which a query copies at startup."""
    settings = {**_STATE_SETTINGS, SHUFFLE_PARTITIONS: shuffle_partitions(spark)}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Streaming jobs for the insert service and the change feed.

All state lives in the tables: key generation continues from the stored keys, and pairs are checked
against the stored pairs. A watermark would expire keys and break their uniqueness.
"""

import logging
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.execution import create_small_df
from castlake.ingest.service import IngestService
from castlake.operators.ordering import split_into_ranges
from castlake.replication.changes import FilmReplica
from castlake.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

REBUILDS = "model_rebuilds"

_REBUILD_COLUMNS = (
    "batch string, requested boolean, succeeded boolean, error_text string"
)


def start_ingest(
    requests: DataFrame,
    service: IngestService,
    rebuild: Callable[[], object] | None = None,
    interval: str | None = None,
    max_requests: int | None = None,
) -> StreamingQuery:
    """Apply requests as they arrive, and call ``rebuild`` after each batch that added a film.

    If batches arrive in ``seq`` order, the result matches applying all requests in one batch. A
    backlog is split into ``seq`` ranges of about ``max_requests`` each. Small batches are compacted
    incrementally, so the cost per batch does not grow over time.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        for chunk_df, chunk_name in _split_batch(batch_df, batch_name, max_requests):
            service.apply(chunk_df, chunk_name)
            if rebuild:
                refresh_on_ingest(service, chunk_name, rebuild)

    return start_foreach_batch(
        requests, service.warehouse, "ingest", process_batch, interval
    )


def refresh_on_ingest(
    service: IngestService, batch_name: str, rebuild: Callable[[], object]
) -> None:
    """Rebuild if an applied batch added a film, and record the outcome in :data:`REBUILDS`.

    Failures are recorded, not raised: the rows are already stored, and the next film insert
    triggers another rebuild.
    """
    warehouse = service.warehouse
    if warehouse.has_batch(REBUILDS, batch_name):
        return
    requested = service.accepted_any("film", batch_name)
    succeeded = None
    error_text = None
    if requested:
        try:
            rebuild()
            succeeded = True
        except Exception as error:
            log.exception("the models were not rebuilt after batch %s", batch_name)
            succeeded, error_text = False, f"{type(error).__name__}: {error}"
    status = [(batch_name, requested, succeeded, error_text)]
    warehouse.merge_small_batches(REBUILDS)
    warehouse.append(
        REBUILDS, create_small_df(warehouse.spark, status, _REBUILD_COLUMNS), batch_name
    )


def start_apply_changes(
    changes: DataFrame, replica: FilmReplica, interval: str | None = None
) -> StreamingQuery:
    """Merge film changes into an initialized replica as they arrive, in any order."""

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        replica.apply(batch_df)

    return start_foreach_batch(
        changes, replica.warehouse, replica.table.name, process_batch, interval
    )


def _split_batch(
    df: DataFrame, batch_name: str, chunk_size: int | None
) -> Iterator[tuple[DataFrame, str]]:
    """Split a batch into named ``seq`` ranges of about ``chunk_size`` rows.

    Chunks are named by their maximum ``seq``, so a replay with different boundaries skips no rows.
    """
    num_chunks = math.ceil(df.count() / chunk_size) if chunk_size else 1
    if num_chunks <= 1:
        yield df, batch_name
        return
    for chunk_df in split_into_ranges(df, "seq", num_chunks):
        yield chunk_df, f"{batch_name}-through-{chunk_df.agg(F.max('seq')).first()[0]}"

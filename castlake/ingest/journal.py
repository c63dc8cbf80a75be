"""Write-ahead journal of request outcomes, used to populate the target tables.

A batch updates several tables, but writes are only atomic per table. Its outcomes, including
generated keys, are therefore written to a single journal table first and then applied to the target
tables. If a run is interrupted, the next run replays the journal without re-evaluating requests.
"""

import uuid
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.execution import run_concurrently
from castlake.ingest.outcomes import ValidatedBatch
from castlake.ingest.screening import ENTITIES, is_entity
from castlake.operators.constraints import REJECTION_COLUMNS, accepted, filter_rejected
from castlake.sources.keyed import KeyedTable
from castlake.sources.warehouse import Warehouse

OUTCOMES_TABLE = "request_outcomes"
RETRIES_TABLE = "link_retries"
REJECTS_TABLE = "rejected_requests"
JOURNAL_TABLES = (OUTCOMES_TABLE, RETRIES_TABLE)

# Journal metadata keys: the seq high-water mark, the last batch ID, the entities that batch may
# insert rows for, and the key counters for those rows.
_HIGHEST_SEQ = "highest_seq"
_LAST_BATCH = "last_batch"
_LAST_ENTITIES = "last_entities"
_LAST_COUNTERS = "last_counters"
_REJECT_COLUMNS = ("seq", "entity", *REJECTION_COLUMNS, "payload")


def get_rejects_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, REJECTS_TABLE, ["seq"])


def highest_seq(warehouse: Warehouse, journal: str = OUTCOMES_TABLE) -> int | None:
    """Return the journal's high-water mark, an upper bound on the ``seq`` values it contains."""
    return warehouse.notes(journal).get(_HIGHEST_SEQ)


def get_entities_with_valid_requests(
    warehouse: Warehouse, batch_id: str
) -> list[str] | None:
    """Return the entities with a valid request in the batch, or None if it is not the latest."""
    metadata = warehouse.notes(OUTCOMES_TABLE)
    return metadata[_LAST_ENTITIES] if metadata.get(_LAST_BATCH) == batch_id else None


def commit_batch(
    warehouse: Warehouse,
    journal: str,
    validated_batch: ValidatedBatch,
    outcomes: DataFrame,
    batch_id: str | None = None,
) -> str:
    """Journal a batch's outcomes, apply them to the target tables and return the batch ID."""
    seqs = (validated_batch.highest_seq, highest_seq(warehouse, journal))
    batch_id = batch_id or uuid.uuid4().hex
    metadata = {
        _HIGHEST_SEQ: max((seq for seq in seqs if seq is not None), default=None),
        _LAST_BATCH: batch_id,
        _LAST_ENTITIES: list(validated_batch.passing),
        _LAST_COUNTERS: validated_batch.counters,
    }
    warehouse.merge_small_batches(journal)
    warehouse.append(journal, outcomes, batch_id, metadata)
    finish(warehouse)
    return batch_id


def finish(warehouse: Warehouse) -> None:
    """Apply each journal's last batch to the target tables. Earlier batches are already applied."""
    _finalize_batch(warehouse, OUTCOMES_TABLE, _new_rejects)
    _finalize_batch(warehouse, RETRIES_TABLE, _resolved_rejects)


def clear_request_history(warehouse: Warehouse, entities: Collection[str]) -> None:
    """Delete the history for ``entities`` so their requests can be replayed against new tables."""
    retained_entities = [entity for entity in ENTITIES if entity not in entities]
    if retained_entities:
        finish(warehouse)
    for journal in filter(warehouse.exists, JOURNAL_TABLES):
        metadata = {_HIGHEST_SEQ: highest_seq(warehouse, journal)}
        warehouse.replace(
            journal,
            warehouse.read(journal).filter(is_entity(*retained_entities)),
            metadata,
        )
    if warehouse.exists(REJECTS_TABLE):
        get_rejects_table(warehouse).keep_only(is_entity(*retained_entities))


def _finalize_batch(
    warehouse: Warehouse, journal: str, build_rejects: Callable[[DataFrame], DataFrame]
) -> None:
    metadata = warehouse.notes(journal)
    batch_id = metadata.get(_LAST_BATCH)
    commit_marker = f"{journal}/{batch_id}"
    if batch_id is None or warehouse.has_mark(commit_marker):
        return
    outcomes = warehouse.read(journal, [batch_id])

    def append_accepted_rows(entity: str) -> None:
        spec = ENTITIES[entity]
        # Sort by primary key during compaction so later batches can skip files by key range.
        warehouse.merge_small_batches(
            spec.name, lambda df: df.orderBy(*spec.primary_key)
        )
        accepted_df = accepted(outcomes).filter(is_entity(entity)).select(spec.columns)
        warehouse.append(
            spec.name,
            accepted_df,
            batch_id,
            metadata.get(_LAST_COUNTERS, {}).get(entity),
        )

    writes = [
        partial(append_accepted_rows, entity) for entity in metadata[_LAST_ENTITIES]
    ]
    writes.append(
        partial(get_rejects_table(warehouse).upsert, build_rejects(outcomes), batch_id)
    )
    run_concurrently(warehouse.spark, lambda write: write(), writes)
    warehouse.set_mark(commit_marker)


def _new_rejects(outcomes: DataFrame) -> DataFrame:
    return filter_rejected(outcomes).select(
        *_REJECT_COLUMNS, F.lit(False).alias("resolved")
    )


def _resolved_rejects(retries: DataFrame) -> DataFrame:
    resolved_df = accepted(retries).select("*", "rejection.*")
    return resolved_df.select(*_REJECT_COLUMNS, F.lit(True).alias("resolved"))

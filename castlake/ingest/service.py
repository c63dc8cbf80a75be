"""Apply requests to the warehouse exactly once, using :mod:`castlake.ingest.journal`."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.execution import run_concurrently, spread
from castlake.ingest import journal
from castlake.ingest.journal import JOURNAL_TABLES, OUTCOMES_TABLE, RETRIES_TABLE
from castlake.ingest.outcomes import ValidatedBatch
from castlake.ingest.screening import ENTITIES, is_entity, get_required_tables
from castlake.operators.constraints import REJECTION_COLUMNS, accepted
from castlake.schema import TableSpec
from castlake.sources.load_state import require_no_unfinished_load
from castlake.sources.probe import require_readable
from castlake.sources.scratch import Scratch
from castlake.sources.warehouse import Warehouse


class IngestService:
    """Ingests films, actors and links, or the subset listed in ``entities``.

    Requests have at least ``seq``, ``entity`` and ``payload``, and rows that share a ``seq`` are
    duplicates. Values are cast to the column types of the target tables, which must be readable.
    Requests for a known entity that is not listed are left for another service to process.
    """

    def __init__(self, warehouse: Warehouse, entities: Sequence[str] = tuple(ENTITIES)):
        self.warehouse = warehouse
        require_readable(warehouse, get_required_tables(entities))
        self._entities = {
            entity: self._as_stored(ENTITIES[entity]) for entity in entities
        }

    def apply(self, requests: DataFrame, batch_id: str | None = None) -> None:
        """Append accepted rows and quarantine the rest, skipping requests already processed."""
        self._resume()
        if self.warehouse.has_batch(OUTCOMES_TABLE, batch_id):
            return
        is_other_entity = is_entity(
            *(entity for entity in ENTITIES if entity not in self._entities)
        )
        new_requests = self._not_yet_decided(
            requests.filter(~is_other_entity.eqNullSafe(True))
        )
        with Scratch(self.warehouse.spark) as scratch:
            validated = ValidatedBatch(new_requests, self._entities, scratch)
            if validated.highest_seq is None and self.warehouse.exists(OUTCOMES_TABLE):
                return
            outcomes = _to_journal_rows(validated.decide(self.warehouse))
            journal.commit_batch(
                self.warehouse, OUTCOMES_TABLE, validated, outcomes, batch_id
            )

    def retry_links(self) -> DataFrame:
        """Retry links rejected for a missing parent, and return each one's ``outcome``.

        Recovered links are appended and marked as resolved in the rejects table.
        """
        self._resume()
        unresolved = self.rejects().filter(
            is_entity("link") & (F.col("reason") == "foreign_key") & ~F.col("resolved")
        )
        requests = unresolved.select(
            "seq", "entity", "payload", F.struct(*REJECTION_COLUMNS).alias("rejection")
        )
        with Scratch(self.warehouse.spark) as scratch:
            validated = ValidatedBatch(
                requests, {"link": self._entities["link"]}, scratch
            )
            outcomes = validated.decide(self.warehouse)
            batch_id = journal.commit_batch(
                self.warehouse, RETRIES_TABLE, validated, outcomes
            )
        outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
        return self.warehouse.read(RETRIES_TABLE, [batch_id]).select(
            "seq", "film_id", "actor_id", outcome
        )

    def compact(self) -> None:
        """Compact the batches that ingestion has appended to each table. Run between batches."""
        self._resume()
        tables = [*JOURNAL_TABLES, *(spec.name for spec in self._entities.values())]
        existing_tables = filter(self.warehouse.exists, tables)
        run_concurrently(self.warehouse.spark, self.warehouse.compact, existing_tables)

    def outcomes(self) -> DataFrame:
        """Return each processed request: its values if accepted, else its reason and payload."""
        return self.warehouse.read(OUTCOMES_TABLE)

    def rejects(self) -> DataFrame:
        """Return each rejected request with its reason, field, payload and ``resolved`` flag."""
        return journal.get_rejects_table(self.warehouse).read()

    def accepted_any(self, entity: str, batch_id: str) -> bool:
        """Return whether the batch that was just applied inserted any rows for this entity."""
        if batch_id not in self.warehouse.version(OUTCOMES_TABLE).batches:
            return False
        valid_entities = journal.get_entities_with_valid_requests(
            self.warehouse, batch_id
        )
        # Only links can still be rejected after passing validation.
        if valid_entities is not None and (
            entity not in valid_entities or ENTITIES[entity].serial
        ):
            return entity in valid_entities
        outcomes = self.warehouse.read(OUTCOMES_TABLE, [batch_id])
        return not accepted(outcomes).filter(is_entity(entity)).isEmpty()

    def _as_stored(self, spec: TableSpec) -> TableSpec:
        schema = self.warehouse.version(spec.name).schema
        return replace(
            spec, types={name: schema[name].dataType for name in spec.columns}
        )

    def _resume(self) -> None:
        require_no_unfinished_load(self.warehouse, get_required_tables(ENTITIES))
        journal.finish(self.warehouse)

    def _not_yet_decided(self, requests: DataFrame) -> DataFrame:
        """Drop processed requests, reading only the overlapping journal tail (usually none)."""
        repartitioned = spread(requests, "seq")
        high_watermark = journal.highest_seq(self.warehouse)
        if high_watermark is None:
            return repartitioned
        min_seq = requests.agg(F.min("seq")).first()[0]
        if min_seq is None or min_seq > high_watermark:
            return repartitioned
        return repartitioned.join(
            self.outcomes().filter(F.col("seq") >= min_seq), "seq", "left_anti"
        )


def _to_journal_rows(outcomes: DataFrame) -> DataFrame:
    """Add all entities' columns, keeping values only if accepted and payloads only if rejected."""
    is_accepted = F.isnull("reason")
    existing_columns = set(outcomes.columns)
    value_columns = {
        name: (
            F.when(is_accepted, F.col(name))
            if name in existing_columns
            else F.lit(None).cast(data_type)
        )
        for spec in ENTITIES.values()
        for name, data_type in spec.types.items()
    }
    return outcomes.withColumns(
        {**value_columns, "payload": F.when(~is_accepted, F.col("payload"))}
    )

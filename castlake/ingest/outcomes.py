"""Accept or reject a batch of validated requests as if applied one at a time, in ``seq`` order.

No loop is needed, because order matters in only three ways: a generated key follows the request's
rank among the accepted ones, a parent must have a lower ``seq`` than its child, and among
duplicates the row with the lowest ``seq`` is kept.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from castlake.execution import run_concurrently
from castlake.ingest.screening import Entities, is_entity, validate_records
from castlake.operators import constraints
from castlake.operators.joins import prefilter_by_keys
from castlake.operators.unions import union_all
from castlake.sources import KeyCounter
from castlake.sources.scratch import Scratch
from castlake.sources.warehouse import Metadata, Warehouse, counter_metadata

_INVALID = "invalid"


class ValidatedBatch:
    """A batch of requests, validated once and materialized to scratch space for reuse.

    Deduplication runs after validation, when only rows that are or may still be rejected carry a
    payload. Valid requests are partitioned by entity, so later steps read only what they need.

    Attributes:
        passing: Number of valid requests per entity.
        counters: Key counter metadata to commit with each entity's new rows, set by ``decide``.
    """

    def __init__(self, requests: DataFrame, entities: Entities, scratch: Scratch):
        self._entities, self._scratch = entities, scratch
        is_parent = is_entity(
            *(entity for entity, spec in entities.items() if spec.serial)
        )
        payload = F.when(F.isnotnull("reason") | ~is_parent, F.col("payload"))
        validated = validate_records(requests, entities).withColumn("payload", payload)
        valid_counts = [
            F.count_if(_is_valid_request(entity)).alias(entity) for entity in entities
        ]
        # Observe in the write stage, where a retried task is counted only once.
        observation = Observation()
        deduplicated = validated.dropDuplicates(["seq"]).observe(
            observation, F.max("seq").alias("seq"), *valid_counts
        )
        partition_key = F.when(F.isnull("reason"), F.col("entity")).otherwise(_INVALID)
        self._parts = scratch.materialize_parts(
            deduplicated, partition_key, [*entities, _INVALID]
        )
        self.counters: dict[str, Metadata] = {}
        metrics = observation.get
        self.highest_seq = metrics["seq"]
        self.passing = {
            entity: metrics[entity] for entity in entities if metrics[entity]
        }

    def decide(self, warehouse: Warehouse) -> DataFrame:
        """Assign surrogate keys to new parents and check link keys against all earlier rows.

        Only key columns are read from the warehouse tables.
        """
        parents = [entity for entity in self.passing if self._entities[entity].serial]
        links = [entity for entity in self.passing if entity not in parents]

        def prepare_parent_rows(entity: str) -> tuple[str, DataFrame]:
            keyed = self._with_new_keys(entity, warehouse)
            return self._entities[entity].name, (
                self._scratch.materialize(keyed) if links else keyed
            )

        new_parents = dict(
            run_concurrently(warehouse.spark, prepare_parent_rows, parents)
        )
        checked_links = [
            self._with_keys_checked(entity, warehouse, new_parents) for entity in links
        ]
        return union_all([self._parts[_INVALID], *new_parents.values(), *checked_links])

    def _with_new_keys(self, entity: str, warehouse: Warehouse) -> DataFrame:
        spec = self._entities[entity]
        df = self._parts[entity]
        last_key = warehouse.last_key(spec.name, spec.serial)
        row_count = self.passing[entity]
        append_count = warehouse.version(spec.name).appends() + 1
        self.counters[entity] = counter_metadata(
            KeyCounter(spec.serial, last_key + row_count), append_count
        )
        return constraints.assign_keys(df, spec.serial, "seq", last_key, row_count)

    def _with_keys_checked(
        self, entity: str, warehouse: Warehouse, new_parents: dict[str, DataFrame]
    ) -> DataFrame:
        spec = self._entities[entity]
        df = requests = self._parts[entity]

        def read_existing_keys(table: str, lookup_keys: DataFrame) -> DataFrame:
            return prefilter_by_keys(
                warehouse.read(table).select(lookup_keys.columns),
                lookup_keys,
                self.passing[entity],
            )

        for column, parent, parent_column in spec.foreign_keys:
            parent_keys = read_existing_keys(
                parent, requests.select(F.col(column).alias(parent_column))
            )
            parent_keys = parent_keys.selectExpr("*", "CAST(NULL AS BIGINT) AS seq")
            if parent in new_parents:
                parent_keys = parent_keys.union(
                    new_parents[parent].select(parent_column, "seq")
                )
            df = constraints.enforce_foreign_key(
                df, column, parent_keys, parent_column, "seq"
            )
        existing_keys = read_existing_keys(
            spec.name, requests.select(*spec.primary_key)
        )
        return constraints.enforce_primary_key(
            df, spec.primary_key, "seq", existing_keys
        )


def _is_valid_request(entity: str) -> Column:
    return is_entity(entity) & F.isnull("reason")

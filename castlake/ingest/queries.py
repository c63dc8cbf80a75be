"""Ingest jobs that run a folder's request log against temporary copies of its tables."""

from pyspark.sql import DataFrame, SparkSession

from castlake.catalogue import FILMS
from castlake.execution import spread
from castlake.ingest import monitoring, retention, screening
from castlake.ingest.screening import ENTITIES, is_entity
from castlake.ingest.service import IngestService
from castlake.operators.constraints import REJECTION_COLUMNS, accepted
from castlake.sources.parquet import read_tables_by_name, read_table
from castlake.sources.warehouse import Warehouse


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each payload is a JSON object with the keys its entity requires."""
    return screening.parse_records(_requests(spark, folder)).drop("payload").distinct()


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's typed values, or its rejection reason and field, as a dry run."""
    return (
        screening.validate_records(_requests(spark, folder)).drop("payload").distinct()
    )


def caller_fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invalid requests by caller, entity, reason and field."""
    validated = screening.validate_records(_requests(spark, folder, "caller"))
    results = validated.select("seq", "caller", "entity", *REJECTION_COLUMNS).distinct()
    return monitoring.caller_fault_summary(results)


def ingest_films(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest film requests, returning each inserted row and its key, or a rejection reason."""
    return _ingest_entity(spark, folder, "film")


def ingest_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest actor requests, returning each inserted row and its key, or a rejection reason."""
    return _ingest_entity(spark, folder, "actor")


def ingest_film_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest links between existing films and actors, returning each pair or a rejection reason."""
    return _ingest_entity(spark, folder, "link")


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the full log and return each outcome. Links may reference newly generated keys."""
    outcomes = _apply_request_log(spark, folder).outcomes()
    return outcomes.select("seq", "entity", "reason", "film_id", "actor_id")


def ingest_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted requests, and rejected requests by reason, per day and entity."""
    return monitoring.outcome_summary(_apply_request_log(spark, folder).outcomes())


def retry_rejected_links(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full log, then retry the links that arrived before their parents."""
    return _apply_request_log(spark, folder).retry_links()


def audit_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls that film requests add to each film column."""
    service = _apply_request_log(spark, folder, "film")
    before = read_table(spark, folder, "films")
    after = service.warehouse.read("films")
    return monitoring.null_audit(
        before, after, accepted(service.outcomes()), FILMS.columns
    )


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON keys and types observed in payloads, including ignored keys."""
    return monitoring.payload_key_drift(_requests(spark, folder, "received_at"))


def repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests resent within ten minutes, which would be stored twice."""
    return monitoring.repeated_requests(read_table(spark, folder, "api_requests"))


def purge_history(
    spark: SparkSession, folder: str, retention_days: int = 90
) -> DataFrame:
    """Purge the log and return daily counts of live, archived and dropped duplicate requests."""
    warehouse = Warehouse.temporary(
        spark, **read_tables_by_name(spark, folder, retention.LIVE_TABLE)
    )
    return retention.purge_history(warehouse, retention_days)


def _requests(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    requests = read_table(spark, folder, "api_requests")
    return spread(requests.select("seq", "entity", "payload", *extra_columns), "seq")


def _ingest_entity(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    outcomes = _apply_request_log(spark, folder, entity).outcomes()
    return outcomes.select("seq", "reason", *ENTITIES[entity].columns)


def _apply_request_log(
    spark: SparkSession, folder: str, entity: str | None = None
) -> IngestService:
    """Apply the whole request log, or the requests of one entity, to copies of their tables."""
    entities = [entity] if entity else list(ENTITIES)
    tables = read_tables_by_name(
        spark, folder, *screening.get_required_tables(entities)
    )
    service = IngestService(Warehouse.temporary(spark, **tables), entities)
    requests = read_table(spark, folder, "api_requests")
    service.apply(requests.filter(is_entity(entity)) if entity else requests)
    return service

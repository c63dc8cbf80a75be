"""Queries that run the streaming jobs on the logs stored in a folder.

Each log is replayed in several micro-batches, with one restart partway through. Results are read
from the job's output tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from castlake.ingest.screening import ENTITIES, is_entity, get_required_tables
from castlake.ingest.service import IngestService
from castlake.operators.constraints import accepted
from castlake.operators.ordering import split_into_ranges
from castlake.operators.unions import stack_tables
from castlake.plans.views import Models
from castlake.sources.parquet import read_tables_by_name, read_table, read_tables
from castlake.sources.warehouse import Warehouse
from castlake.streaming.ingestion import start_apply_changes, start_ingest
from castlake.streaming.runner import replay
from castlake.streaming.scores import AverageRatings, ScoreQualityMonitor
from castlake.streaming.traffic import CallerSessions, RequestCounts

NUM_BATCHES = 3


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that streamed requests add to the three tables, with each request's ``seq``."""
    service = _ingest_service(spark, folder)
    replay(_requests(spark, folder), partial(start_ingest, service=service))

    def read_appended_rows(table: str) -> DataFrame:
        # Accepted keys are always new to their table, so the initial load can be skipped.
        _initial_load, *incremental_batches = service.warehouse.version(table).batches
        return service.warehouse.read(table, incremental_batches)

    inserted_by_table = {
        spec.name: accepted(service.outcomes())
        .filter(is_entity(entity))
        .select("seq", *spec.primary_key)
        .join(read_appended_rows(spec.name), list(spec.primary_key))
        for entity, spec in ENTITIES.items()
    }
    return stack_tables(inserted_by_table).selectExpr("seq", "* EXCEPT (seq)")


def refresh_on_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the requests, rebuilding whenever films are added, and return the published mart."""
    service = _ingest_service(spark, folder)
    models = Models(service.warehouse).publish()
    replay(
        _requests(spark, folder),
        partial(start_ingest, service=service, rebuild=models.publish),
    )
    return models.read("film_ratings")


def stream_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return request volume and size per hour and entity."""
    counts = RequestCounts(Warehouse.temporary(spark))
    replay(_requests(spark, folder), counts.start)
    return counts.read()


def stream_caller_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each caller's upload sessions."""
    sessions = CallerSessions(Warehouse.temporary(spark))
    replay(_requests(spark, folder), sessions.start)
    return sessions.read()


def stream_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each film's average score and rating category, using each user's latest score."""
    ratings = AverageRatings(Warehouse.temporary(spark))
    replay(_score_batches(spark, folder), ratings.start)
    return ratings.read()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily failure counts for the data quality checks on incoming scores."""
    films, users = read_tables(spark, folder, "films", "users")
    monitor = ScoreQualityMonitor(Warehouse.temporary(spark), films, users)
    replay(_score_batches(spark, folder), monitor.start)
    return monitor.read()


def _ingest_service(spark: SparkSession, folder: str) -> IngestService:
    tables = read_tables_by_name(spark, folder, *get_required_tables(ENTITIES))
    return IngestService(Warehouse.temporary(spark, **tables))


def _requests(spark: SparkSession, folder: str) -> list[DataFrame]:
    return split_into_ranges(
        read_table(spark, folder, "api_requests"), "seq", NUM_BATCHES
    )


def _score_batches(spark: SparkSession, folder: str) -> list[DataFrame]:
    return split_into_ranges(
        read_table(spark, folder, "film_scores"), "score_id", NUM_BATCHES
    )

"""Streaming tests with out-of-order events, duplicate records and mid-batch failures."""

import random

import pytest

from castlake.ingest.journal import OUTCOMES_TABLE, REJECTS_TABLE
from castlake.ingest.screening import ENTITIES, get_required_tables
from castlake.ingest.service import IngestService
from castlake.sources.parquet import read_tables_by_name, read_table, read_tables
from castlake.streaming import duckdb_sql, ingestion, queries, scores, traffic
from castlake.streaming.runner import read_file_stream, replay
from tests.odd_catalogue import make_film_payload, make_link_payload, write_catalogue
from tests.support import (
    assert_matches_sql,
    at,
    get_test_data_path,
    duck,
    film,
    collect_sorted_rows,
    stopped_at,
    table,
)


@pytest.fixture
def folder():
    return get_test_data_path("sf0.001")


@pytest.fixture
def feed(spark, folder, tmp_path):
    """Stream a table in two shuffled, overlapping batches.

    The second batch fails once when writing to the given table and is then retried.
    """

    def run(source_table, start_query, failing_table):
        rows = read_table(spark, folder, source_table).collect()
        random.Random(7).shuffle(rows)
        midpoint = len(rows) // 2
        first_df = table(spark, source_table, rows[: midpoint + 20])
        second_df = table(spark, source_table, rows[midpoint:])
        input_dir = str(tmp_path / "inbox")

        def process_available_files():
            start_query(
                read_file_stream(spark, input_dir, first_df.schema)
            ).awaitTermination()

        first_df.write.parquet(input_dir)
        process_available_files()
        second_df.write.mode("append").parquet(input_dir)
        with stopped_at(failing_table):
            process_available_files()
        process_available_files()

    return run


def test_request_counts(warehouse, feed, folder):
    counts = traffic.RequestCounts(warehouse)
    feed("api_requests", counts.start, "hourly_requests")
    assert_matches_sql(counts.read(), duckdb_sql.STREAM_REQUEST_COUNTS_SQL, folder)


def test_caller_sessions(warehouse, feed, folder):
    sessions = traffic.CallerSessions(warehouse)
    feed("api_requests", sessions.start, "caller_sessions")
    assert_matches_sql(sessions.read(), duckdb_sql.STREAM_CALLER_SESSIONS_SQL, folder)


def test_late_request_merges_two_sessions(spark, warehouse):
    def delivery(**event_times):
        rows = [
            (ord(label), at(f"01-01 {time}"), "app", "film", "")
            for label, time in event_times.items()
        ]
        return table(spark, "api_requests", rows)

    sessions = traffic.CallerSessions(warehouse)
    late_df = delivery(d="10:30", e="10:00", f="12:00")
    replay([delivery(a="10:00", b="11:00", c="12:10"), late_df], sessions.start)
    assert collect_sorted_rows(
        sessions.read(), "session_start", "session_end", "request_count"
    ) == [
        (at("01-01 10:00"), at("01-01 11:00"), 4),
        (at("01-01 12:00"), at("01-01 12:10"), 2),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_average_ratings(warehouse, feed, folder):
    ratings = scores.AverageRatings(warehouse)
    feed("film_scores", ratings.start, "film_score_totals")
    assert_matches_sql(ratings.read(), duckdb_sql.STREAM_AVERAGE_RATING_SQL, folder)


def test_quality_monitor(spark, warehouse, feed, folder):
    monitor = scores.ScoreQualityMonitor(
        warehouse, *read_tables(spark, folder, "films", "users")
    )
    feed("film_scores", monitor.start, "daily_score_checks")
    sql = duckdb_sql.STREAM_QUALITY_MONITOR_SQL
    assert_matches_sql(monitor.read(), sql, folder)
    failure_count_df = warehouse.read(scores.FAILED_SCORES).selectExpr(
        "sum(size(failed_checks))"
    )
    expected_rows = (
        duck(folder).execute(f"SELECT sum(failures) FROM ({sql})").fetchall()
    )
    assert collect_sorted_rows(failure_count_df) == expected_rows


def test_only_films_trigger_rebuild_and_failed_rebuild_preserves_films(
    spark, warehouse, odd_folder, tmp_path
):
    warehouse.replace_all(
        read_tables_by_name(spark, odd_folder, *get_required_tables(ENTITIES))
    )
    input_dir = str(tmp_path / "inbox")
    film_counts_at_rebuild = []

    def failing_rebuild():
        film_counts_at_rebuild.append(
            warehouse.read("films").filter("title = 'New'").count()
        )
        raise RuntimeError("no models today")

    def ingest_request(*request):
        request_df = table(spark, "api_requests", [request])
        request_df.write.mode("append").parquet(input_dir)
        stream_df = read_file_stream(spark, input_dir, request_df.schema)
        ingestion.start_ingest(
            stream_df, IngestService(warehouse), failing_rebuild
        ).awaitTermination()

    with stopped_at("films"):
        ingest_request(1, at("01-01"), "app", "film", make_film_payload())
    ingest_request(2, at("01-01"), "app", "actor", '{"actor_name": "Late"}')

    assert film_counts_at_rebuild == [1]
    assert warehouse.read("films").filter("title = 'New'").count() == 1
    assert collect_sorted_rows(warehouse.read(ingestion.REBUILDS).drop("batch")) == [
        (False, None, None),
        (True, False, "RuntimeError: no models today"),
    ]


def test_long_running_stream_compacts_batches_and_restarts_once(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("castlake.sources.warehouse.MERGE_FAN_IN", 2)
    warehouse.replace("actors", table(spark, "actors", [(100, "Stored")]))
    view = warehouse.register("actors")
    service = IngestService(warehouse, ["actor"])
    applied_batches = []
    start_calls = []
    original_apply = service.apply

    def make_actor_requests(*seqs):
        rows = [
            (seq, at("01-01"), "app", "actor", f'{{"actor_name": "{seq}"}}')
            for seq in seqs
        ]
        return table(spark, "api_requests", rows)

    def record_and_apply(requests_df, batch):
        applied_batches.append((requests_df.count(), batch))
        original_apply(requests_df, batch)

    def start_query(stream_df, interval):
        start_calls.append(interval)
        return ingestion.start_ingest(
            stream_df, service, interval=interval, max_requests=2
        )

    monkeypatch.setattr(service, "apply", record_and_apply)
    backlog_df = make_actor_requests(*range(10, 2, -1))
    replay(
        [
            make_actor_requests(1),
            make_actor_requests(2),
            backlog_df,
            make_actor_requests(11),
            make_actor_requests(12),
        ],
        start_query,
    )
    assert len(start_calls) == 2
    assert [size for size, _ in applied_batches] == [1, 1, 2, 2, 2, 2, 1, 1]
    assert collect_sorted_rows(spark.table(view))[1:] == [
        (100 + seq, str(seq)) for seq in range(1, 13)
    ]
    versions = [
        warehouse.version(name) for name in ("actors", OUTCOMES_TABLE, REJECTS_TABLE)
    ]
    assert all(len(version.batches) <= 5 < version.appends() for version in versions)

    _, compacted_batch = applied_batches[1]
    original_apply(make_actor_requests(99), compacted_batch)
    assert [
        warehouse.version(name) for name in ("actors", OUTCOMES_TABLE, REJECTS_TABLE)
    ] == versions


def test_reads_appended_rows_without_scanning_initial_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("castlake.sources.warehouse.MERGE_FAN_IN", 2)
    # The null keys, duplicate rows and missing payload are synthetic cases for this test.
    requests = [
        ("film", make_film_payload()),
        ("link", make_link_payload(1, 1)),
        ("film", make_film_payload()),
        ("link", make_link_payload(2, 1)),
        ("film", make_film_payload()),
        ("actor", None),
    ]
    folder = write_catalogue(
        tmp_path,
        films=[film(1), film(1), film(None)],
        actors=[(1, "Ada")],
        film_actors=[(1, 1), (1, 1), (2, None)],
        api_requests=[
            (seq, at("01-01"), "app", *request) for seq, request in enumerate(requests)
        ]
        * 2,
    )
    appended_df = queries.stream_ingest(spark, folder)
    assert collect_sorted_rows(
        appended_df, "seq", "table_name", "film_id", "actor_id"
    ) == [
        (0, "films", 2, None),
        (2, "films", 3, None),
        (3, "film_actors", 2, 1),
        (4, "films", 4, None),
    ]
    table_files = [
        path for path in appended_df.inputFiles() if f"/{OUTCOMES_TABLE}/" not in path
    ]
    assert spark.read.parquet(*table_files).count() == 4

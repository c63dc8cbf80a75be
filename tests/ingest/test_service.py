import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from castlake.ingest import queries, retention
from castlake.ingest.journal import OUTCOMES_TABLE, REJECTS_TABLE
from castlake.ingest.service import IngestService
from castlake.operators import joins
from castlake.sources.parquet import read_table
from castlake.sources.probe import UnreadableTableError
from castlake.sources.warehouse import Warehouse
from tests.odd_catalogue import make_film_payload, make_link_payload
from tests.support import (
    at,
    film,
    get_executed_plan,
    planned_writes,
    collect_sorted_rows,
    stopped_at,
    table,
)

TABLES = ("films", "actors", "film_actors")


@pytest.fixture
def service(spark, warehouse):
    seed_rows = {
        "films": [film(1), film(3)],
        "actors": [(2, "Ada")],
        "film_actors": [(1, 2)],
    }
    warehouse.replace_all(
        {name: table(spark, name, rows) for name, rows in seed_rows.items()}
    )
    return IngestService(warehouse)


def make_requests_df(spark, requests):
    rows = [
        (seq, at("01-01"), "app", entity, payload) for seq, entity, payload in requests
    ]
    return table(spark, "api_requests", rows)


def random_requests(num_requests):
    rng = random.Random(6)
    for seq in range(num_requests):
        entity = rng.choice(["film", "actor"] + ["link"] * 8)
        name = rng.choice(["Good", "Good", None])
        payloads = {
            "film": make_film_payload(title=name),
            "actor": json.dumps({"actor_name": name}),
            "link": make_link_payload(rng.randint(1, 14), rng.randint(1, 14)),
        }
        yield seq, entity, payloads[entity]


def ingest_sequentially(requests):
    keys = {"film": {1, 3}, "actor": {2}}
    links, rejects = {(1, 2)}, []
    for seq, entity, payload in requests:
        first, *rest = json.loads(payload).values()
        if entity != "link" and first is None:
            rejects.append((seq, "not_null"))
        elif entity != "link":
            keys[entity].add(max(keys[entity]) + 1)
        elif first not in keys["film"] or rest[0] not in keys["actor"]:
            rejects.append((seq, "foreign_key"))
        elif (first, *rest) in links:
            rejects.append((seq, "duplicate_key"))
        else:
            links.add((first, *rest))
    return sorted(keys["film"]), sorted(keys["actor"]), sorted(links), rejects


def collect_service_state(service):
    films, actors, links = (
        collect_sorted_rows(service.warehouse.read(name)) for name in TABLES
    )
    rejects = collect_sorted_rows(service.rejects(), "seq", "reason")
    return [row[0] for row in films], [row[0] for row in actors], links, rejects


def test_overlapping_batches_match_sequential_ingestion(
    spark, service, tiny_slices, monkeypatch
):
    # The first batch's keys fit within the broadcast limit; the second batch's exceed it.
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 120)
    requests = list(random_requests(300))
    for batch in (requests[:120] * 2, requests[100:]):
        service.apply(make_requests_df(spark, batch[::-1]))
        service.compact()
    assert collect_service_state(service) == ingest_sequentially(requests)
    assert all(
        len(service.warehouse.version(name).batches) == 2
        for name in (*TABLES, OUTCOMES_TABLE)
    )

    versions = [
        service.warehouse.version(name)
        for name in (*TABLES, OUTCOMES_TABLE, REJECTS_TABLE)
    ]
    service.apply(make_requests_df(spark, requests))
    assert [
        service.warehouse.version(name)
        for name in (*TABLES, OUTCOMES_TABLE, REJECTS_TABLE)
    ] == versions


@pytest.mark.parametrize("unwritten", [OUTCOMES_TABLE, "actors", REJECTS_TABLE])
def test_rerun_after_interrupted_write_is_idempotent(spark, service, unwritten):
    requests = list(random_requests(100))
    with stopped_at(unwritten):
        service.apply(make_requests_df(spark, requests))
    restarted = IngestService(Warehouse(spark, service.warehouse.root))
    restarted.apply(make_requests_df(spark, requests))
    assert collect_service_state(restarted) == ingest_sequentially(requests)


def test_retried_link_is_inserted_once_and_marked_resolved(spark, service):
    orphan_link = make_link_payload(4, 2)
    requests = [
        (1, "link", orphan_link),
        (2, "link", orphan_link),
        (3, "link", make_link_payload(4, 9)),
    ]
    service.apply(
        make_requests_df(spark, [*requests, (4, "film", make_film_payload())])
    )
    with stopped_at(REJECTS_TABLE):
        service.retry_links()
    assert collect_sorted_rows(service.retry_links()) == [
        (2, 4, 2, "duplicate_key"),
        (3, 4, 9, "foreign_key"),
    ]
    assert collect_sorted_rows(service.warehouse.read("film_actors")) == [
        (1, 2),
        (4, 2),
    ]
    assert collect_sorted_rows(service.rejects())[0] == (
        1,
        "link",
        "foreign_key",
        "film_id",
        orphan_link,
        True,
    )
    assert collect_sorted_rows(service.rejects(), "seq", "resolved") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_values_are_cast_to_target_table_schema(spark, warehouse):
    widened_df = table(spark, "films").withColumn(
        "price", F.col("price").cast("decimal(9,3)")
    )
    warehouse.create("films", widened_df.schema)
    request = (1, "film", make_film_payload(price=1200.0005))
    IngestService(warehouse, ["film"]).apply(make_requests_df(spark, [request]))
    assert collect_sorted_rows(warehouse.read("films"), "film_id", "price") == [
        (1, Decimal("1200.001"))
    ]


def test_init_raises_when_tables_are_missing(warehouse):
    with pytest.raises(UnreadableTableError, match="film_actors"):
        IngestService(warehouse)


def test_interrupted_purge_does_not_lose_or_duplicate_rows(
    spark, warehouse, odd_folder
):
    requests_df = read_table(spark, odd_folder, "api_requests")
    warehouse.replace(retention.LIVE_TABLE, requests_df)
    with stopped_at(retention.LIVE_TABLE):
        retention.purge_history(warehouse, 30)
    assert warehouse.read(retention.LIVE_TABLE).count() == requests_df.count()

    first_result = collect_sorted_rows(retention.purge_history(warehouse, 30))
    assert collect_sorted_rows(retention.purge_history(warehouse, 30)) == [
        row for row in first_result if row[1]
    ]
    live_df = warehouse.read(retention.LIVE_TABLE)
    archive_df = warehouse.read(retention.ARCHIVE_TABLE)
    assert archive_df.count() == 6
    assert collect_sorted_rows(live_df.union(archive_df)) == collect_sorted_rows(
        requests_df.distinct()
    )


def test_services_for_different_entities_share_request_log(spark, service):
    requests_df = make_requests_df(
        spark, [(1, "actor", '{"actor_name": "Bo"}'), (2, "film", make_film_payload())]
    )
    for entity in ("film", "actor"):
        IngestService(service.warehouse, [entity]).apply(requests_df)
    assert collect_service_state(service) == ([1, 3, 4], [2, 3], [(1, 2)], [])


def test_each_step_scans_only_its_batch_partition(spark, service, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with planned_writes() as plans:
        service.apply(make_requests_df(spark, random_requests(100)))
    scans = re.findall(r"FileScan .*castlake-steps.*", "\n".join(plans))
    partitions = {
        partition
        for scan in scans
        for partition in re.findall(r"\(_part#\d+ = (\w+)\)", scan)
    }
    assert partitions == {"film", "actor", "link", "invalid"}
    assert not any("EqualTo(entity" in scan for scan in scans)


def test_accepted_any_skips_table_read_for_latest_batch(spark, service, monkeypatch):
    service.apply(
        make_requests_df(spark, [(1, "actor", '{"actor_name": "Bo"}')]), "first"
    )
    service.apply(
        make_requests_df(
            spark,
            [(2, "film", make_film_payload()), (3, "link", make_link_payload(1, 2))],
        ),
        "last",
    )
    assert service.accepted_any("actor", "first") and not service.accepted_any(
        "film", "first"
    )
    assert not service.accepted_any("link", "last")
    monkeypatch.delattr(Warehouse, "read")
    assert service.accepted_any("film", "last") and not service.accepted_any(
        "actor", "last"
    )


def test_keys_stay_consecutive_with_empty_batches_nulls_and_duplicate_seq(
    spark, service
):
    service.apply(make_requests_df(spark, []))
    assert service.outcomes().isEmpty()

    # These invalid requests are synthetic test data.
    invalid_requests = [
        (1, None, make_film_payload()),
        (2, "film", None),
        (3, "invalid", "{}"),
        (None, "link", ""),
    ]
    service.apply(make_requests_df(spark, invalid_requests * 2))
    actor_payload = '{"actor_name": "Bo"}'
    service.apply(
        make_requests_df(
            spark, [(4, "film", make_film_payload()), (4, "actor", actor_payload)]
        )
    )
    service.apply(
        make_requests_df(
            spark, [(5, "film", make_film_payload()), (6, "actor", actor_payload)] * 2
        )
    )
    films, actors, links, rejects = collect_service_state(service)
    assert (films, actors) in [([1, 3, 4, 5], [2, 3]), ([1, 3, 4], [2, 3, 4])]
    assert links == [(1, 2)]
    assert rejects == [
        (None, "malformed_json"),
        (1, "unknown_entity"),
        (2, "malformed_json"),
        (3, "unknown_entity"),
    ]


def test_payload_is_never_a_shuffle_key(spark, odd_folder):
    read_queries = (
        queries.parse_records,
        queries.caller_fault_summary,
        queries.payload_key_drift,
    )
    with planned_writes() as plans:
        for query in (*read_queries, queries.ingest_actors, queries.purge_history):
            plans.append(get_executed_plan(query(spark, odd_folder)))
    shuffle_keys = re.findall(r"hashpartitioning\(.*", "\n".join(plans))
    assert shuffle_keys and not any("payload" in key for key in shuffle_keys)

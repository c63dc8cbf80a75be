"""Monitoring reports on API requests and their ingestion outcomes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions import strict_json
from castlake.functions.times import epoch_micros, micros
from castlake.ingest.screening import ENTITIES, is_entity
from castlake.operators.checks import status_from_failures
from castlake.operators.ordering import SlicedWindow, previous
from castlake.operators.unions import stack_tables


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Count requests and callers per day, entity and outcome, with each outcome's share."""
    counts = outcomes.groupBy(
        F.col("received_at").cast("date").alias("request_date"),
        "entity",
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
    ).agg(
        F.count("*").alias("request_count"),
        F.count_distinct("caller").alias("caller_count"),
    )
    total = F.sum("request_count").over(Window.partitionBy("request_date", "entity"))
    return counts.withColumn("share", F.col("request_count") / total)


def caller_fault_summary(validated: DataFrame) -> DataFrame:
    """Count invalid requests per caller, entity, reason and field, with the first ``seq`` of each.

    ``share`` is relative to all of the caller's requests for the entity, which distinguishes a
    broken client from a high-volume one.
    """
    counts = validated.groupBy("caller", "entity", "reason", "field").agg(
        F.count("*").alias("request_count"), F.min("seq").alias("first_seq")
    )
    total = F.sum("request_count").over(Window.partitionBy("caller", "entity"))
    return counts.withColumn("share", F.col("request_count") / total).filter(
        F.isnotnull("reason")
    )


def null_audit(
    before: DataFrame, after: DataFrame, inserts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count nulls per column before and after ingestion, with the first ``seq`` to insert one.

    Inserts may contain nulls that the data tests forbid. This reports how many failures they cause.
    """
    is_before = F.col("role") == "before"
    is_after = F.col("role") == "after"
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_before).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.count_if(is_before & F.isnull(name)).alias("nulls_before"),
            F.count_if(is_after & F.isnull(name)).alias("nulls_after"),
            F.min(F.when(F.isnull(name), F.col("seq"))).alias("first_seq"),
        )
        for name in columns
    ]
    tables_by_role = {
        "before": before,
        "after": after,
        "insert": inserts.select("seq", *columns),
    }
    totals = stack_tables(tables_by_role, "role").agg(
        F.array(*column_stats).alias("figures")
    )
    return totals.select(F.inline("figures")).withColumn(
        "status", status_from_failures(F.col("nulls_after"))
    )


def payload_key_drift(requests: DataFrame) -> DataFrame:
    """Profile top-level keys and JSON types in valid payloads per entity, with first/last seen."""
    known_requests = requests.filter(is_entity(*ENTITIES)).select(
        "seq", "received_at", "entity", "payload"
    )
    payload_keys = (
        strict_json.explode_json_keys(known_requests, "payload")
        .drop("payload")
        .distinct()
    )
    required_conditions = [
        is_entity(entity) & F.col("key_name").isin(spec.supplied)
        for entity, spec in ENTITIES.items()
    ]
    return (
        payload_keys.groupBy("entity", "key_name", "json_type")
        .agg(
            F.count("*").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("is_required", F.greatest(*required_conditions))
    )


def repeated_requests(
    requests: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find requests that repeat an earlier caller, entity and payload within ``max_gap``.

    Payloads are compared by their SHA-256 digest to avoid shuffling them.
    """
    hashed = requests.dropna(subset=["caller", "payload"]).select(
        "seq",
        "caller",
        "entity",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        epoch_micros(F.col("received_at")).alias("micros"),
    )
    window = SlicedWindow(hashed, ["caller", "entity", "digest"], ["micros", "seq"])
    with_previous = window.apply(
        hashed.distinct(), earlier=previous(F.struct("seq", "micros"))
    )
    return with_previous.select(
        "seq",
        F.col("earlier.seq").alias("previous_seq"),
        "caller",
        "entity",
        (F.col("micros") - F.col("earlier.micros")).alias("gap_micros"),
    ).filter(F.col("gap_micros") <= micros(max_gap))

"""Streaming metrics for the request log.

Requests are deduplicated on ``seq``. The deduplication state never expires because a duplicate can
arrive arbitrarily late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.functions.numbers import floor_to_multiple
from castlake.functions.times import epoch_micros, hour_start, micros
from castlake.ingest.screening import ENTITIES, is_entity
from castlake.sources.keyed import KeyedTable
from castlake.sources.warehouse import Warehouse
from castlake.streaming.runner import start_foreach_batch

_SESSION_COUNTS = ["request_count", *(f"{entity}_requests" for entity in ENTITIES)]


class RequestCounts:
    """Request counts and payload sizes per hour and entity."""

    def __init__(self, warehouse: Warehouse):
        self._table = KeyedTable(warehouse, "hourly_requests", ["hour_start", "entity"])

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        payload_sizes = requests.select(
            "seq",
            hour_start(F.col("received_at")).alias("hour_start"),
            "entity",
            F.coalesce(F.length("payload"), F.lit(0)).alias("chars"),
        )
        hourly_stats = (
            payload_sizes.dropDuplicates(["seq"])
            .groupBy(*self._table.keys)
            .agg(
                F.count("*").alias("request_count"),
                F.count_if(F.col("chars") == 0).alias("empty_count"),
                F.sum("chars").alias("total_chars"),
                F.max("chars").alias("max_chars"),
            )
        )
        table = self._table
        return start_foreach_batch(
            hourly_stats,
            table.warehouse,
            table.name,
            table.upsert,
            interval,
            stateful=True,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CallerSessions:
    """Request sessions per caller, split on inactivity longer than ``gap``.

    Spark's session window would sort all of a caller's requests in one task. Requests in the same
    time bucket of length ``gap`` always share a session, so each batch is pre-aggregated to one row
    per caller and bucket. These rows are then sorted with the stored sessions they could merge with.
    """

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        self._table = KeyedTable(
            warehouse, "caller_sessions", ["caller", "session_start"]
        )
        self._gap = gap

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        deduped = (
            requests.filter(F.isnotnull("caller"))
            .drop("payload")
            .dropDuplicates(["seq"])
        )
        table = self._table
        return start_foreach_batch(
            deduped, table.warehouse, table.name, self._add, interval, stateful=True
        )

    def read(self) -> DataFrame:
        return _standing(self._table.read())

    def _add(self, requests: DataFrame, batch_name: str) -> None:
        time_bucket = floor_to_multiple(
            epoch_micros(F.col("received_at")), micros(self._gap)
        )
        partial_sessions = (
            requests.groupBy("caller", time_bucket.alias("slot"))
            .agg(
                F.min("received_at").alias("session_start"),
                F.max("received_at").alias("session_end"),
                F.count("*").alias("request_count"),
                *(
                    F.count_if(is_entity(name)).alias(f"{name}_requests")
                    for name in ENTITIES
                ),
            )
            .drop("slot")
            .withColumn("stored", F.lit(False))
        )
        if self._table.exists():
            stored = self._within_reach(requests)
            partial_sessions = partial_sessions.unionByName(
                stored.withColumn("stored", F.lit(True))
            )
        self._table.upsert(self._changed_sessions(partial_sessions), batch_name)

    def _within_reach(self, requests: DataFrame) -> DataFrame:
        """Return stored sessions within ``gap`` of the time range of their caller's new requests."""
        time_ranges = requests.groupBy("caller").agg(
            (F.min("received_at") - F.lit(self._gap)).alias("earliest"),
            (F.max("received_at") + F.lit(self._gap)).alias("latest"),
        )
        stored = _standing(self._table.lookup(time_ranges.select("caller")))
        overlaps_range = F.expr("session_end >= earliest AND session_start <= latest")
        return (
            stored.join(time_ranges, "caller")
            .filter(overlaps_range)
            .select(stored.columns)
        )

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions at most ``gap`` apart, returning only new or changed sessions.

        Sessions are keyed by start time. A stored session that now starts earlier, or is merged
        into an earlier one, is returned under its old key as a tombstone with ``absorbed`` set.
        """
        caller_window = Window.partitionBy("caller").orderBy(
            "session_start", F.desc("stored")
        )
        prev_max_end = F.max("session_end").over(
            caller_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = F.coalesce(
            F.col("session_start") - prev_max_end > F.lit(self._gap), F.lit(True)
        )
        sessionized = partial_sessions.withColumn("opens", starts_session).withColumn(
            "session_no", F.count_if("opens").over(caller_window)
        )
        session_window = Window.partitionBy("caller", "session_no")
        has_new_requests = ~F.every("stored").over(session_window)
        merged = sessionized.select(
            "caller",
            "session_start",
            F.max("session_end").over(session_window).alias("session_end"),
            *(F.sum(name).over(session_window).alias(name) for name in _SESSION_COUNTS),
            (~F.col("opens")).alias("absorbed"),
            (has_new_requests & (F.col("opens") | F.col("stored"))).alias("changed"),
        )
        return merged.filter("changed").drop("changed")


def _standing(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~F.col("absorbed")).drop("absorbed")

"""Retention and archiving for the live request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.operators.unions import stack_tables
from castlake.sources.warehouse import Warehouse

LIVE_TABLE = "api_requests"
ARCHIVE_TABLE = "api_requests_archive"


def purge_history(warehouse: Warehouse, retention_days: int = 90) -> DataFrame:
    """Archive expired requests, drop duplicate deliveries, and return row counts per day.

    A request expires when its date is more than ``retention_days`` before the log's latest date.
    The archive is written first and idempotently, so an interrupted run is safe to retry.
    """
    log = warehouse.read(LIVE_TABLE)
    day = F.unix_date(_request_date())
    first_day, last_day = log.agg(F.min(day), F.max(day)).first()
    is_expired = day < F.lit(last_day) - retention_days
    if not warehouse.exists(ARCHIVE_TABLE):
        warehouse.create(ARCHIVE_TABLE, log.schema)

    def read_archive() -> DataFrame:
        # Filter on the raw column so that predicate pushdown can skip older archive files.
        start_time = F.date_from_unix_date(F.lit(first_day)).cast("timestamp_ntz")
        return warehouse.read(ARCHIVE_TABLE).filter(F.col("received_at") >= start_time)

    expired, retained = (
        log.filter(condition).dropDuplicates(["seq"])
        for condition in (is_expired, ~is_expired)
    )
    warehouse.append(ARCHIVE_TABLE, expired.join(read_archive(), "seq", "left_anti"))
    warehouse.replace(LIVE_TABLE, retained)

    sources = {
        "log": log,
        "live": warehouse.read(LIVE_TABLE),
        "archive": read_archive(),
    }
    log_count, live_count, archived_count = (
        F.count_if(F.col("place") == source) for source in sources
    )
    return (
        stack_tables(sources, "place")
        .groupBy(_request_date().alias("request_date"))
        .agg(
            live_count.alias("live_rows"),
            archived_count.alias("archived_rows"),
            (
                log_count
                - F.count_distinct(F.when(F.col("place") == "log", F.col("seq")))
            ).alias("dropped_repeats"),
            log_count.alias("logged"),
        )
        .filter(F.col("logged") > 0)
        .drop("logged")
    )


def _request_date() -> Column:
    return F.col("received_at").cast("date")

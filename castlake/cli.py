"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import importlib
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from castlake.catalogue import API_REQUESTS, FILM_SCORES, SOURCE_TABLES
from castlake.execution import create_small_df
from castlake.ingest.service import IngestService
from castlake.plans.mart import DEFAULT_TITLE, extend_mart
from castlake.plans.views import MODELS, Models
from castlake.plans.workflow import load_and_transform
from castlake.quality.suite import quality_report
from castlake.replication import backup
from castlake.replication.database_load import load_database_tables
from castlake.replication.full_copy import replicate_database, stage_snapshot
from castlake.replication.resync import resync_destination
from castlake.replication.seeding import seed_database
from castlake.session import build_session
from castlake.sources import ListedSource
from castlake.sources.database import Database
from castlake.sources.parquet import ParquetFolder
from castlake.sources.scratch import scratch_folder
from castlake.sources.warehouse import Warehouse
from castlake.streaming.ingestion import start_ingest
from castlake.streaming.runner import read_file_stream

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "replication",
    "ingest",
    "streaming",
    "quality",
    "reports",
    "matching",
    "network",
    "learning",
)

_MAX_DISPLAY_ROWS = 50

_ARGUMENTS = {
    "name": {},
    "--source": {
        "required": True,
        "help": "a folder of <table>.parquet, or a JDBC URL",
    },
    "--source-options": {
        "help": "a JSON file of Spark JDBC options, such as user and password"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel reads per database table",
    },
    "--copy": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "what to copy, instead of all tables",
    },
    "--destination": {"required": True, "help": "the JDBC URL of the database to load"},
    "--destination-options": {"help": "as --source-options, for the destination"},
    "--warehouse": {"required": True, "help": "the destination's folder"},
    "--namespace": {"help": "the catalog database that holds the views"},
    "--title": {
        "default": DEFAULT_TITLE,
        "help": "the title that specific_movie looks up",
    },
    "--backup": {
        "required": True,
        "help": "the backup's folder, or a single backup file",
    },
    "--requests": {"required": True, "help": "a folder of files with insert requests"},
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "of those files",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '30 seconds'"
    },
    "--max-requests": {
        "type": int,
        "help": "apply a backlog in batches of about this size",
    },
    "--extended": {
        "action": "store_true",
        "help": "test the mart with cast sizes and mean scores",
    },
    "--tables": {"required": True, "help": "a folder of <table>.parquet"},
    "--output": {
        "help": "write all rows as Parquet to this new folder instead of showing some"
    },
}
_SOURCE_ARGS = ("--source", "--source-options", "--connections")
_WAREHOUSE_ARGS = ("--warehouse", "--namespace")
_REQUEST_ARGS = ("--requests", "--format")


def discover_queries() -> dict[str, Query]:
    """Return all queries that need only a Spark session and a table directory, keyed by name."""
    return get_module_queries(
        f"castlake.{package}.queries" for package in _QUERY_PACKAGES
    )


def get_module_queries(module_names: Iterable[str]) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, args: Namespace) -> None:
    """Replicate the source if it has not been loaded yet, then publish the models."""
    load_and_transform(
        _open_source(spark, args), _warehouse(spark, args), args.title, args.copy
    )


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Replicate the source, overwriting existing warehouse tables."""
    replicate_database(_open_source(spark, args), _warehouse(spark, args), args.copy)


def _resync(spark: SparkSession, args: Namespace) -> None:
    """Resync from the source and its change logs, preserving locally ingested rows."""
    resync_destination(_open_source(spark, args), _warehouse(spark, args))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the source into a relational database, quarantining invalid rows in the warehouse."""
    # The load scans each table several times, so stage a snapshot to avoid repeated source reads.
    path = scratch_folder(spark, "snapshot")
    snapshot = stage_snapshot(_open_source(spark, args), path, SOURCE_TABLES)
    tables = {table: snapshot.read(table) for table in SOURCE_TABLES}
    database = _open_database(
        spark, args.destination, args.destination_options, args.connections
    )
    load_database_tables(tables, database, _warehouse(spark, args)).show()


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Seed a new catalogue, generating new keys and enforcing constraints."""
    seed_database(_read_source_tables(spark, args), _warehouse(spark, args))


def _dump(spark: SparkSession, args: Namespace) -> None:
    """Dump the source tables to a text backup."""
    backup.dump_database(_read_source_tables(spark, args), args.backup)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a text backup, overwriting existing warehouse tables."""
    backup.restore_dump(
        backup.read_backup_lines(spark, args.backup), _warehouse(spark, args)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of insert requests."""
    requests = spark.read.load(
        args.requests, args.format, API_REQUESTS.schema, mode="FAILFAST"
    )
    IngestService(_warehouse(spark, args)).apply(requests)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Apply insert requests from a file stream, rebuilding the models when films are added."""
    warehouse = _warehouse(spark, args)
    requests = read_file_stream(spark, args.requests, API_REQUESTS.schema, args.format)
    service = IngestService(warehouse)
    rebuild = Models(warehouse, args.title).publish
    start_ingest(
        requests, service, rebuild, args.interval, args.max_requests
    ).awaitTermination()


def _retry_links(spark: SparkSession, args: Namespace) -> None:
    """Retry links that were rejected because of a missing film or actor."""
    IngestService(_warehouse(spark, args)).retry_links().groupBy(
        "outcome"
    ).count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small ingest batches and list folders no longer referenced by any table."""
    warehouse = _warehouse(spark, args)
    IngestService(warehouse).compact()
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality tests. Exit with status 1 unless all of them pass."""
    models = _load_models(spark, args)

    def read_table(table: str) -> DataFrame:
        use_extended_mart = args.extended and table == "film_ratings"
        return _build_extended_mart(models) if use_extended_mart else models.read(table)

    report = quality_report(spark, read_table)
    report.show(report.count(), truncate=False)
    return 0 if report.filter("status != 'pass'").isEmpty() else 1


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a warehouse table or model."""
    source = (
        _load_models(spark, args) if args.name in MODELS else _warehouse(spark, args)
    )
    _write_or_show(source.read(args.name), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a folder of tables."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args)


_COMMANDS = {
    "run": (_run, (*_SOURCE_ARGS, *_WAREHOUSE_ARGS, "--copy", "--title")),
    "copy": (_copy, (*_SOURCE_ARGS, *_WAREHOUSE_ARGS, "--copy")),
    "resync": (_resync, (*_SOURCE_ARGS, *_WAREHOUSE_ARGS)),
    "load": (
        _load,
        (*_SOURCE_ARGS, "--destination", "--destination-options", *_WAREHOUSE_ARGS),
    ),
    "seed": (_seed, (*_SOURCE_ARGS, *_WAREHOUSE_ARGS)),
    "dump": (_dump, (*_SOURCE_ARGS, "--backup")),
    "restore": (_restore, ("--backup", *_WAREHOUSE_ARGS)),
    "ingest": (_ingest, (*_REQUEST_ARGS, *_WAREHOUSE_ARGS)),
    "stream": (
        _stream,
        (*_REQUEST_ARGS, *_WAREHOUSE_ARGS, "--title", "--interval", "--max-requests"),
    ),
    "retry-links": (_retry_links, _WAREHOUSE_ARGS),
    "compact": (_compact, _WAREHOUSE_ARGS),
    "test": (_test, (*_WAREHOUSE_ARGS, "--title", "--extended")),
    "show": (_show, ("name", *_WAREHOUSE_ARGS, "--title", "--output")),
    "query": (_query, ("--tables", "--output")),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit status. Job exceptions propagate to the caller."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("castlake").setLevel(logging.INFO)
    return args.job(spark or build_session(), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def _open_source(spark: SparkSession, args: Namespace) -> ListedSource:
    if not args.source.startswith("jdbc:"):
        return ParquetFolder(spark, args.source)
    return _open_database(spark, args.source, args.source_options, args.connections)


def _open_database(
    spark: SparkSession, url: str, options_path: str | None, connections: int
) -> Database:
    """Open a JDBC database. Options come from a file to keep passwords out of the process list."""
    options = json.loads(Path(options_path).read_text()) if options_path else {}
    return Database(
        spark, url, {key: str(value) for key, value in options.items()}, connections
    )


def _read_source_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    source = _open_source(spark, args)
    return {table: source.read(table) for table in SOURCE_TABLES}


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _load_models(spark: SparkSession, args: Namespace) -> Models:
    """Load the models, publishing them if needed. Views do not persist without a metastore."""
    models = Models(_warehouse(spark, args), args.title)
    return models if models.are_published() else models.publish()


def _build_extended_mart(models: Models) -> DataFrame:
    """Build the extended mart. Without user scores, each film's mean defaults to its own rating."""
    scores = create_small_df(models.spark, [], FILM_SCORES.schema.toDDL())
    if models.warehouse.exists(FILM_SCORES.name):
        scores = models.warehouse.read(FILM_SCORES.name)
    return extend_mart(models.read("film_ratings"), models.read("film_actors"), scores)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS)

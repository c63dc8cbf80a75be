"""The destination warehouse: versioned Parquet tables with atomic writes.

Spark writes each batch to a separate folder. The write is then committed with a small version
manifest that lists the table's folders::

    <root>/films/6f1c.../part-*.parquet
    <root>/films/_versions/0000000002.json

As a result, a job can read the table it overwrites, an interrupted job leaves the previous version
readable, and a committed batch is not written twice. Each table supports one writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlake.execution import run_concurrently
from castlake.functions.sql_text import identifier, quote_literal
from castlake.sources import KeyCounter
from castlake.sources.files import Folder
from castlake.sources.scratch import scratch_folder

Metadata = Mapping[str, Any]
Merge = Callable[[DataFrame], DataFrame]

# Number of batches with the same append count that are compacted into one.
MERGE_FAN_IN = 8

_KEY_COLUMN = "key_column"
_KEY_COUNTER = "key_counter"
_COUNTED_APPENDS = "counted_appends"
_REGISTERED = "registered"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        batches: Mapping of batch name to folder, oldest first.
        notes: Progress metadata, committed atomically with the data it describes.
        origin: The version number of the most recent full overwrite.
        merged: The number of appends in each compacted batch.
    """

    number: int
    schema: StructType
    batches: Mapping[str, str]
    notes: Metadata
    origin: int = 0
    merged: Mapping[str, int] = field(default_factory=dict)

    def appends(self, batches: Iterable[str] | None = None) -> int:
        """Count the writes in the table or the given batches. Compaction preserves the count."""
        return sum(self.merged.get(batch, 1) for batch in batches or self.batches)

    def followed_by(self, **changes) -> "Version":
        return replace(self, number=self.number + 1, **changes)


@dataclass(frozen=True)
class StagedBatch:
    """A batch that has been written to a table's folder but not yet committed."""

    name: str
    rows: DataFrame


def counter_metadata(
    counter: KeyCounter | None, appends: int | None = None
) -> Metadata:
    """Build the metadata for a key counter that covers the table's first ``appends`` writes."""
    if counter is None:
        return {}
    return {
        _KEY_COLUMN: counter.column,
        _KEY_COUNTER: counter.last,
        _COUNTED_APPENDS: appends,
    }


class Warehouse:
    """Versioned tables under ``root``. Registered tables appear in the catalog ``namespace``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.uri()
        self.namespace = namespace or f"castlake_{_digest(self.root)}"
        self._last_seen: dict[str, Version] = {}
        self._partitions: dict[str, set[str]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse in a new scratch folder, seeded with copies of the given tables."""
        warehouse = cls(spark, scratch_folder(spark, "warehouse"))
        warehouse.replace_all(tables)
        return warehouse

    def tables(self) -> list[str]:
        return [
            name for name in self.folder.names() if name[0] != "_" and self.exists(name)
        ]

    def exists(self, table: str) -> bool:
        return self._current(table) is not None

    def version(self, table: str) -> Version:
        version = self._current(table)
        if version is None:
            raise MissingTableError(f"no table {table!r} in {self.root}")
        return version

    def notes(self, table: str) -> Metadata:
        """Return the table's progress metadata, or an empty dict if the table does not exist."""
        version = self._current(table)
        return version.notes if version else {}

    def has_batch(self, table: str, batch: str | None) -> bool:
        """Return whether the table contains the batch, even if it has since been compacted."""
        version = self._current(table)
        if version is None or batch is None:
            return False
        return batch in version.batches or self.has_mark(
            _merge_marker_path(table, version, batch)
        )

    def last_key(self, table: str, column: str) -> int:
        """Return the last allocated key, scanning the table only if the counter may be stale."""
        version = self.version(table)
        if version.notes.get(_COUNTED_APPENDS) == version.appends():
            return version.notes[_KEY_COUNTER]
        max_key = self.read(table).agg(F.max(column)).first()[0]
        candidates = (max_key, version.notes.get(_KEY_COUNTER))
        return max((key for key in candidates if key is not None), default=0)

    def key_counters(self) -> dict[str, KeyCounter]:
        return {
            table: KeyCounter(column, self.last_key(table, column))
            for table in self.tables()
            if (column := self.notes(table).get(_KEY_COLUMN))
        }

    def read(self, table: str, batches: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given batches. Later writes do not affect it."""
        version = self.version(table)
        selected_batches = version.batches if batches is None else batches
        paths = [
            f"{self.root}/{table}/{version.batches[batch]}"
            for batch in selected_batches
        ]
        if not paths:
            return self.spark.range(0).selectExpr(
                *_cast_expressions(version.schema, "NULL")
            )
        return self.spark.read.schema(version.schema).parquet(*paths)

    def create(
        self, table: str, schema: StructType, notes: Metadata | None = None
    ) -> None:
        """Create an empty table, replacing it if it already exists."""
        self._publish(table, _new_base_version(self._current(table), schema, {}, notes))

    def replace(self, table: str, df: DataFrame, notes: Metadata | None = None) -> None:
        """Overwrite the table with ``df``."""
        previous = self._current(table)
        folder = self._write(table, df)
        self._publish(
            table, _new_base_version(previous, df.schema, {folder: folder}, notes)
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def stage(self, table: str, df: DataFrame) -> StagedBatch:
        """Stage ``df`` for :meth:`replace_staged`. Only the caller can read it until committed."""
        folder = self._write(table, df)
        staged_df = self.spark.read.schema(df.schema).parquet(
            f"{self.root}/{table}/{folder}"
        )
        return StagedBatch(folder, staged_df)

    def replace_staged(
        self, table: str, batches: Sequence[StagedBatch], notes: Metadata | None = None
    ) -> None:
        """Overwrite the table with the staged batches, which must share the same schema."""
        schema = batches[0].rows.schema
        folders = {batch.name: batch.name for batch in batches}
        self._publish(
            table, _new_base_version(self._current(table), schema, folders, notes)
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: str | None = None,
        notes: Metadata | None = None,
    ) -> str:
        """Append ``df``, creating the table if needed, and return the batch name.

        This is a no-op if the table already contains a batch named ``batch``.
        """
        if self.has_batch(table, batch):
            return batch
        previous = self._current(table) or Version(0, df.schema, {}, {})
        if set(df.columns) != set(previous.schema.names):
            raise ValueError(
                f"{table} has columns {previous.schema.names}, not {df.columns}"
            )
        folder = self._write(table, df.selectExpr(*_cast_expressions(previous.schema)))
        batches = {**previous.batches, batch or folder: folder}
        notes = {**previous.notes, **(notes or {})}
        self._publish(table, previous.followed_by(batches=batches, notes=notes))
        return batch or folder

    def append_all(
        self, tables: Mapping[str, DataFrame], batch: str | None = None
    ) -> None:
        """Append to several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.append(table, tables[table], batch), tables
        )

    def compact(self, table: str, merge_func: Merge | None = None) -> None:
        """Compact all batches after the base batch into one."""
        incremental_batches = list(self.version(table).batches)[1:]
        if len(incremental_batches) > 1:
            self._merge(table, incremental_batches, merge_func)

    def merge_small_batches(self, table: str, merge_func: Merge | None = None) -> None:
        """Compact the latest :data:`MERGE_FAN_IN` batches while their append counts are equal.

        Run before each append, this tiered compaction keeps both the folder count and write
        amplification logarithmic in the number of appends.
        """
        while version := self._current(table):
            latest = list(version.batches)[1:][-MERGE_FAN_IN:]
            if (
                len(latest) < MERGE_FAN_IN
                or len({version.appends([name]) for name in latest}) > 1
            ):
                return
            self._merge(table, latest, merge_func)

    def unused_folders(self, table: str) -> list[str]:
        """List folders orphaned by old versions or failed writes, for a retention job to delete."""
        referenced = {"_versions", *self.version(table).batches.values()}
        names = self.folder.names(table)
        return [
            f"{self.root}/{table}/{name}" for name in names if name not in referenced
        ]

    def has_mark(self, name: str) -> bool:
        return self.folder.exists(f"_marks/{name}")

    def set_mark(self, name: str) -> None:
        """Write a marker file to the warehouse to record that a step has completed."""
        if not self.has_mark(name):
            self.folder.write_text(f"_marks/{name}", "")

    def catalog_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this warehouse."""
        return f"{identifier(self.namespace)}.{identifier(name)}"

    def register(self, table: str) -> str:
        """Register the table in the Spark catalog and return its qualified name.

        Batch folders become partitions of an external table, and a view selects the current ones.
        Later commits refresh the view, so catalog readers also switch versions atomically.
        """
        version = self.version(table)
        view_name = self.catalog_name(table)
        target = self.catalog_name(
            f"{table}_files_{_digest(version.schema.simpleString())}"
        )
        folders = {quote_literal(folder): folder for folder in version.batches.values()}
        known = (
            self._partitions.get(target, ())
            if self.spark.catalog.tableExists(target)
            else ()
        )
        partition_clauses = " ".join(
            f"PARTITION (batch_folder = {value}) LOCATION {self._location(table, folder)}"
            for value, folder in folders.items()
            if value not in known
        )
        namespace = identifier(self.namespace)
        sql = self.spark.sql
        sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {self._location('_catalog')}"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {target} ({version.schema.toNullable().toDDL()})"
            f" USING parquet PARTITIONED BY (batch_folder STRING) LOCATION {self._location(table)}"
        )
        if partition_clauses:
            sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {partition_clauses}")
        self._partitions[target] = set(folders)
        sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * EXCEPT (batch_folder) FROM {target}"
            f" WHERE batch_folder IN ({', '.join(folders) or 'NULL'})"
        )
        self.set_mark(_REGISTERED)
        return view_name

    def _location(self, *segments: str) -> str:
        return quote_literal("/".join([self.root, *segments]))

    def _write(self, table: str, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{table}/{folder}")
        return folder

    def _merge(
        self, table: str, input_batches: Sequence[str], merge_func: Merge | None
    ) -> None:
        """Compact batches, tracking their names with marker files to keep the manifest small."""
        version = self.version(table)
        df = self.read(table, input_batches)
        folder = self._write(table, merge_func(df) if merge_func else df)
        for batch in input_batches:
            self.set_mark(_merge_marker_path(table, version, batch))
        batches, append_counts = (
            {
                batch: value
                for batch, value in mapping.items()
                if batch not in input_batches
            }
            for mapping in (version.batches, version.merged)
        )
        batches[folder], append_counts[folder] = folder, version.appends(input_batches)
        self._publish(table, version.followed_by(batches=batches, merged=append_counts))

    def _publish(self, table: str, version: Version) -> None:
        """Commit the table's next version, failing if another writer has already committed it."""
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        self.folder.write_text(
            _version_file(table, version.number), json.dumps(manifest)
        )
        self._last_seen[table] = version
        if self.has_mark(_REGISTERED) and self.spark.catalog.tableExists(
            self.catalog_name(table)
        ):
            self.register(table)

    def _current(self, table: str) -> Version | None:
        cached = self._last_seen.get(table)
        if cached and not self.folder.exists(_version_file(table, cached.number + 1)):
            return cached
        version_files = self.folder.names(f"{table}/_versions")
        if not version_files:
            return None
        number = int(version_files[-1].removesuffix(".json"))
        manifest = json.loads(self.folder.read_text(_version_file(table, number)))
        manifest.update(number=number, schema=StructType.fromJson(manifest["schema"]))
        self._last_seen[table] = Version(**manifest)
        return self._last_seen[table]


def _new_base_version(
    previous: Version | None,
    schema: StructType,
    batches: Mapping[str, str],
    notes: Metadata | None,
) -> Version:
    number = previous.number + 1 if previous else 1
    return Version(number, schema, batches, notes or {}, origin=number)


def _merge_marker_path(table: str, version: Version, batch: str) -> str:
    return (
        f"merged/{table}/{version.origin}/{hashlib.sha256(batch.encode()).hexdigest()}"
    )


def _version_file(table: str, number: int) -> str:
    return f"{table}/_versions/{number:010d}.json"


def _cast_expressions(schema: StructType, value: str | None = None) -> list[str]:
    """Build SQL expressions that cast each column, or ``value`` if given, to its schema type."""
    return [
        f"CAST({value or identifier(column.name)} AS {column.dataType.simpleString()})"
        f" AS {identifier(column.name)}"
        for column in schema
    ]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]

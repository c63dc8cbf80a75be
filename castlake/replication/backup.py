r"""Write and restore text backups, and verify them against the live tables.

Backup data is a sequence of COPY blocks, with arbitrary content allowed between them::

    COPY public.actors (actor_id, actor_name) FROM stdin;
    1<tab>Ada Example
    \.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from castlake.catalogue import SOURCE_SPECS
from castlake.execution import run_concurrently, create_small_df, spread
from castlake.functions import copy_text
from castlake.functions.labels import map_codes
from castlake.functions.parsing import PLAIN_NUMBER
from castlake.operators import constraints
from castlake.operators.checks import status_from_failures
from castlake.operators.constraints import Rule
from castlake.operators.ordering import SlicedWindow, row_number, with_last_marker
from castlake.operators.unions import stack_tables
from castlake.replication.refill import refilling
from castlake.schema import TableSpec
from castlake.sources import KeyCounter
from castlake.sources.files import Folder
from castlake.sources.scratch import Scratch, materialize
from castlake.sources.warehouse import Warehouse, counter_metadata

BAD_LINES = "bad_backup_lines"
_BAD_LINE_COLUMNS = (
    "line_no",
    "table_name",
    *constraints.REJECTION_COLUMNS,
    "line_text",
)

# Header prefix of any COPY block, header prefix of catalogue blocks, and the block terminator.
_ANY_BLOCK = "COPY "
_CATALOGUE_BLOCK = "COPY public."
_END_OF_BLOCK = "\\."
# Header and terminator files, named to sort before and after Spark's part files.
_HEAD_FILE, _TAIL_FILE = "head.txt", "tail.txt"
# Prefix of a statement that sets a key counter (a PostgreSQL sequence).
_SET_COUNTER = "SELECT pg_catalog.setval"


def dump_database(
    tables: Mapping[str, DataFrame],
    path: str,
    specs: Sequence[TableSpec] = SOURCE_SPECS,
) -> None:
    """Write ``schema.sql``, ``data/<table>/*.txt`` and ``sequences.sql`` into a new folder.

    A table's files, in name order, are one block: the first and the last hold the lines that frame
    it. So each table is read once and written without a shuffle, and its files of rows can be
    loaded side by side. Any failure raises, and leaves the backup without its ``sequences.sql``.
    """
    spark = tables[specs[0].name].sparkSession
    folder = Folder(spark, path)
    folder.write_text("schema.sql", _schema_script(specs))

    def dump_table(spec: TableSpec) -> str:
        observation = Observation()
        data_dir = f"data/{spec.name}"
        df = tables[spec.name].observe(
            observation, F.max(spec.serial or F.lit(None)).alias("highest")
        )
        df.select(copy_text.encode_line(spec.schema)).write.text(
            f"{path}/{data_dir}", lineSep="\n"
        )
        header = (
            f"{_CATALOGUE_BLOCK}{spec.name} ({', '.join(spec.columns)}) FROM stdin;"
        )
        folder.write_text(f"{data_dir}/{_HEAD_FILE}", f"{header}\n")
        folder.write_text(f"{data_dir}/{_TAIL_FILE}", f"{_END_OF_BLOCK}\n")
        if (max_key := observation.get.get("highest")) is None:
            return ""
        return f"{_SET_COUNTER}('{_sequence_name(spec)}', {max_key}, true);\n"

    folder.write_text(
        "sequences.sql", "".join(run_concurrently(spark, dump_table, specs))
    )


def read_dumped_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the rows :func:`dump_database` wrote for a table as ``line_text``, in any order."""
    lines = spark.read.text(f"{path}/data/{table}", lineSep="\n").toDF("line_text")
    line = F.col("line_text")
    return lines.filter(~line.startswith(_ANY_BLOCK) & (line != _END_OF_BLOCK))


def read_backup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line_text`` from a file, or all files under a folder in name order.

    Large files are divided into splits, each read sequentially by a single task.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("line_text"),
    )
    window = SlicedWindow(lines, [], ["file_path", "file_block_start", "read_no"])
    return materialize(
        window.apply(lines, line_no=row_number()).select("line_no", "line_text")
    )


def filter_control_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that start or end a COPY block, or set a key counter."""
    line = F.col("line_text")
    is_block_boundary = line.startswith(_ANY_BLOCK) | (line == _END_OF_BLOCK)
    return lines.filter(is_block_boundary | line.startswith(_SET_COUNTER))


def block_lines(
    lines: DataFrame, tables: Sequence[str], control_lines: DataFrame | None = None
) -> DataFrame:
    """Return the data lines of the given tables' COPY blocks, tagged with ``table_name``.

    A block ends at its terminator, at the next block header, or at the end of the input. Passing
    materialized ``control_lines`` avoids an extra scan of the lines.
    """
    line = F.col("line_text")
    table_names = F.lit(list(tables))
    header_table = F.regexp_extract(line, rf"\A\Q{_CATALOGUE_BLOCK}\E([^ ]+) ", 1)
    # Table numbers are 1-based; 0 marks lines outside the requested tables.
    table_no = F.array_position(table_names, header_table).cast("int")
    boundary = F.when(line.startswith(_ANY_BLOCK), table_no).when(
        line == _END_OF_BLOCK, 0
    )
    return (
        with_last_marker(lines, "line_no", "table_no", boundary, control_lines)
        .filter(boundary.isNull() & (F.col("table_no") > 0))
        .select(
            *lines.columns,
            F.get(table_names, F.col("table_no") - 1).alias("table_name"),
        )
    )


def key_counters(
    lines: DataFrame, specs: Sequence[TableSpec] = SOURCE_SPECS
) -> DataFrame:
    """Return the last generated key per ``table_name`` as ``counter``, if the backup records it."""
    pattern = rf"\A\Q{_SET_COUNTER}\E\('([^']+)', (-?[0-9]+), (true|false)\);"
    sequence, value, is_called = (
        F.regexp_extract("line_text", pattern, group) for group in (1, 2, 3)
    )
    table_by_sequence = {
        _sequence_name(spec): spec.name for spec in specs if spec.serial
    }
    counter = F.try_subtract(
        value.try_cast("bigint"), (is_called == "false").cast("int")
    )
    return (
        lines.filter(F.col("line_text").startswith(_SET_COUNTER))
        .groupBy(map_codes(sequence, table_by_sequence).alias("table_name"))
        .agg(F.max_by(counter, "line_no").alias("counter"))
        .dropna()
    )


def check_key_counters(
    lines: DataFrame,
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec] = SOURCE_SPECS,
) -> DataFrame:
    """Count the live keys that would be reused after a restore, per table with generated keys."""
    counters = dict(key_counters(lines, specs).collect())

    def check_table(spec: TableSpec) -> DataFrame:
        counter = F.lit(counters.get(spec.name)).cast("bigint")
        keys_beyond_counter = F.count_if(F.col(spec.serial) > counter)
        return tables[spec.name].agg(
            counter.alias("counter"),
            F.max(spec.serial).alias("highest_live_key"),
            F.when(counter.isNotNull(), keys_beyond_counter).alias(
                "keys_beyond_counter"
            ),
        )

    results = stack_tables(
        {spec.name: check_table(spec) for spec in specs if spec.serial}
    )
    return results.withColumn(
        "status", status_from_failures(F.col("keys_beyond_counter"))
    )


def restore_dump(
    lines: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = SOURCE_SPECS,
    keep_line_no: bool = False,
) -> None:
    """Recreate the tables and load a backup into them, without checking their constraints.

    Lines with the wrong field count or an unparseable field are quarantined in the
    :data:`BAD_LINES` table. With ``keep_line_no``, each row includes its source line number. Key
    counters are also restored, so the keys of deleted rows are not reused.

    One pass over the lines finds the blocks and counters, and a second decodes the rows.
    """
    serial_columns = {spec.name: spec.serial for spec in specs}
    with Scratch(warehouse.spark) as scratch:
        control_lines = scratch.materialize(filter_control_lines(lines))
        counter_rows = key_counters(control_lines, specs).collect()
        counters = {
            table: KeyCounter(serial_columns[table], last_key)
            for table, last_key in counter_rows
        }
        data_lines = block_lines(
            spread(lines, "line_no"), list(serial_columns), control_lines
        )
        decoded = scratch.materialize(_decode(data_lines, specs))
        lineage_columns = ["line_no"] if keep_line_no else []
        tables_to_load = {
            spec.name: constraints.accepted(decoded)
            .filter(F.col("table_name") == spec.name)
            .select(*lineage_columns, *spec.columns)
            for spec in specs
        }
        tables_to_load[BAD_LINES] = constraints.filter_rejected(decoded).select(
            *_BAD_LINE_COLUMNS
        )
        with refilling(warehouse, tables_to_load):
            for table, df in tables_to_load.items():
                warehouse.create(
                    table, df.schema, counter_metadata(counters.get(table))
                )
            warehouse.append_all(tables_to_load)


def verify_backup(
    lines: DataFrame,
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec] = SOURCE_SPECS,
) -> DataFrame:
    """Count the matching, live-only and backup-only rows of each table.

    Live rows are encoded as COPY lines and compared as text, so nothing is decoded or restored.
    """
    table_names = [spec.name for spec in specs]
    backup = block_lines(lines, table_names).selectExpr(
        "table_name", "line_text", "1 AS backup", "0 AS live"
    )
    encoded = {
        spec.name: tables[spec.name].select(
            copy_text.encode_line(spec.schema).alias("line_text")
        )
        for spec in specs
    }
    live = stack_tables(encoded).selectExpr("*", "0", "1")
    # Placeholder rows ensure that a table empty on both sides is reported with zero counts.
    placeholder_rows = [(name, "", 0, 0) for name in table_names]
    placeholders = create_small_df(
        lines.sparkSession, placeholder_rows, backup.schema.toDDL()
    )
    line_counts = (
        backup.union(live)
        .union(placeholders)
        .groupBy("table_name", "line_text")
        .agg(F.sum("backup").alias("backup"), F.sum("live").alias("live"))
    )
    in_backup = F.col("backup") > 0
    return line_counts.groupBy("table_name").agg(
        F.sum("backup").alias("backup_lines"),
        F.sum("live").alias("live_rows"),
        F.sum(F.when(in_backup, F.col("live")).otherwise(0)).alias("matching_rows"),
        F.sum(F.when(~in_backup, F.col("live")).otherwise(0)).alias("only_live"),
        F.count_if(in_backup & (F.col("live") == 0)).alias("only_backup"),
    )


def _decode(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Decode all tables' lines in one pass. Assumes same-named columns have the same type."""

    def lookup_by_table(mapping: Mapping[str, int]) -> Column:
        return map_codes(F.col("table_name"), mapping)

    def get_field_text(name: str) -> Column:
        positions = {
            spec.name: spec.columns.index(name) for spec in specs if name in spec.types
        }
        return F.get("fields", lookup_by_table(positions))

    types = {
        name: data_type for spec in specs for name, data_type in spec.types.items()
    }
    split_lines = lines.withColumn("fields", copy_text.decode_line(F.col("line_text")))
    untyped = split_lines.withColumns({name: get_field_text(name) for name in types})
    typed, type_rules = constraints.conform_types(untyped, types, PLAIN_NUMBER)
    wrong_field_count = F.size("fields") != lookup_by_table(
        {spec.name: len(spec.types) for spec in specs}
    )
    return (
        constraints.apply_rules(
            typed, [Rule("field_count", None, wrong_field_count), *type_rules]
        )
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
        .select(*_BAD_LINE_COLUMNS, *types)
    )


def _sequence_name(spec: TableSpec) -> str:
    return f"public.{spec.name}_{spec.serial}_seq"


def _schema_script(specs: Sequence[TableSpec]) -> str:
    def get_sql_type(spec: TableSpec, name: str) -> str:
        if name == spec.serial:
            return "bigserial"
        if name in spec.max_length:
            return f"varchar({spec.max_length[name]})"
        return spec.types[name].simpleString().replace("string", "text")

    statements = [
        f"DROP TABLE IF EXISTS public.{spec.name};" for spec in reversed(specs)
    ]
    for spec in specs:
        definitions = spec.definitions(
            {name: get_sql_type(spec, name) for name in spec.types}
        )
        definitions += [
            f"CHECK ({name} BETWEEN {low} AND {high})"
            for name, (low, high) in spec.ranges.items()
        ]
        body = ",\n    ".join(definitions)
        statements.append(f"\nCREATE TABLE public.{spec.name} (\n    {body}\n);")
    return "\n".join(statements) + "\n"

import pytest
from pyspark.sql import functions as F

from castlake.catalogue import SOURCE_TABLES
from castlake.execution import create_small_df
from castlake.ingest.service import IngestService
from castlake.operators import ordering
from castlake.replication import backup
from castlake.sources.parquet import read_tables_by_name, read_table
from tests.odd_catalogue import make_film_payload
from tests.support import at, get_executed_plan, collect_sorted_rows, stopped_at, table


@pytest.fixture
def tables(spark, odd_folder):
    return read_tables_by_name(spark, odd_folder, *SOURCE_TABLES)


def with_read_counter(df, read_counter):
    def count_reads(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_reads, df.schema)


def test_dump_reads_each_row_once_and_handles_empty_tables(spark, tmp_path):
    read_counter = spark.sparkContext.accumulator(0)
    tables = {name: table(spark, name) for name in SOURCE_TABLES}
    actors_df = table(spark, "actors", [(4, "Ada"), (9, "Bo")])
    tables["actors"] = with_read_counter(actors_df, read_counter)
    backup.dump_database(tables, str(tmp_path))
    assert read_counter.value == 2
    sequences_sql = (tmp_path / "sequences.sql").read_text()
    assert (
        sequences_sql
        == "SELECT pg_catalog.setval('public.actors_actor_id_seq', 9, true);\n"
    )


def test_failed_dump_raises_and_does_not_write_sequences(tables, tmp_path):
    tables["actors"] = tables["actors"].withColumn(
        "actor_name", F.raise_error("unreadable")
    )
    with pytest.raises(Exception, match="unreadable"):
        backup.dump_database(tables, str(tmp_path))
    assert not (tmp_path / "sequences.sql").exists()


def test_read_backup_lines_preserves_order_across_file_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"line {i}" if i % 7 else "" for i in range(1000)]
    (tmp_path / "a.sql").write_text("\n".join(lines[:990]) + "\n")
    (tmp_path / "b.sql").write_text("\n".join(lines[990:]) + "\n")
    assert collect_sorted_rows(backup.read_backup_lines(spark, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_block_lookup_avoids_shuffle_and_matches_window_fallback(
    spark, odd_folder, monkeypatch
):
    lines_df = read_table(spark, odd_folder, "dump_lines")
    lookup_result_df = backup.block_lines(lines_df, SOURCE_TABLES)
    monkeypatch.setattr(ordering, "MAX_LISTED_MARKS", 2)
    window_result_df = backup.block_lines(lines_df, SOURCE_TABLES)
    assert "Exchange" not in get_executed_plan(
        lookup_result_df
    ) and "Window" in get_executed_plan(window_result_df)
    assert (
        collect_sorted_rows(lookup_result_df)
        == collect_sorted_rows(window_result_df)
        != []
    )


@pytest.mark.parametrize("texts", [[], ["-- no block", "1\tAda"]])
def test_backup_without_blocks_returns_no_rows(spark, texts):
    lines_df = create_small_df(
        spark, enumerate(texts), "line_no bigint, line_text string"
    )
    assert backup.block_lines(lines_df, SOURCE_TABLES).collect() == []


def test_restore_reads_each_line_twice(spark, warehouse, odd_folder):
    lines_df = read_table(spark, odd_folder, "dump_lines")
    read_counter = spark.sparkContext.accumulator(0)
    backup.restore_dump(with_read_counter(lines_df, read_counter), warehouse)
    assert read_counter.value == 2 * lines_df.count()


def test_malformed_lines_are_quarantined_once_after_interrupted_restore(
    spark, warehouse, odd_folder
):
    lines_df = read_table(spark, odd_folder, "dump_lines")
    backup.restore_dump(lines_df, warehouse)
    with stopped_at("actors"):
        backup.restore_dump(lines_df, warehouse)
    backup.restore_dump(lines_df, warehouse)
    assert warehouse.read("actors").count() == 6
    assert collect_sorted_rows(
        warehouse.read(backup.BAD_LINES), "table_name", "reason", "field"
    ) == [
        ("actors", "field_count", None),
        ("actors", "field_count", None),
        ("actors", "invalid_number", "actor_id"),
        ("actors", "invalid_number", "actor_id"),
        ("films", "invalid_date", "release_date"),
        ("films", "invalid_number", "price"),
    ]


def test_new_keys_continue_from_restored_sequence(spark, warehouse, odd_folder):
    backup.restore_dump(read_table(spark, odd_folder, "dump_lines"), warehouse)
    request = (1, at("01-01"), "app", "film", make_film_payload())
    IngestService(warehouse).apply(table(spark, "api_requests", [request]))
    assert collect_sorted_rows(warehouse.read("films"), "film_id") == [
        (4,),
        (250,),
        (301,),
    ]

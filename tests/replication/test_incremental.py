import math

from castlake.catalogue import FILMS, SOURCE_TABLES
from castlake.replication import incremental, reconcile, sampling
from castlake.sources.parquet import read_tables_by_name, read_table, read_tables
from tests.support import at, film, collect_sorted_rows, stopped_at, table


def test_incremental_load_is_idempotent(spark, warehouse, odd_folder):
    source_df, dest_df = read_tables(spark, odd_folder, "films", "dest_films")
    warehouse.replace("films", dest_df)
    with stopped_at("films"):
        incremental.incremental_load(source_df, warehouse, "films", "film_id")
    assert incremental.incremental_load(source_df, warehouse, "films", "film_id") == 7
    assert incremental.incremental_load(source_df, warehouse, "films", "film_id") == 0


def test_upsert_is_atomic_and_idempotent(spark, warehouse, odd_folder):
    source_df, dest_df = read_tables(spark, odd_folder, "films", "dest_films")
    warehouse.replace("films", dest_df)
    with stopped_at("films"):
        incremental.upsert(source_df, warehouse, "films", "film_id")
    assert collect_sorted_rows(warehouse.read("films")) == collect_sorted_rows(dest_df)

    incremental.upsert(source_df, warehouse, "films", "film_id")
    merged_rows = collect_sorted_rows(warehouse.read("films"), *FILMS.columns)
    incremental.upsert(source_df, warehouse, "films", "film_id")
    assert collect_sorted_rows(warehouse.read("films"), *FILMS.columns) == merged_rows
    unmerged_df = warehouse.read(incremental.unmerged_table_name("films"))
    expected = (
        [(None, "null_key")] * 3 + [(1, "superseded")] * 2 + [(500, "superseded")]
    )
    assert collect_sorted_rows(unmerged_df, "film_id", "reason") == expected


def test_range_checksums_detect_values_moved_between_columns_or_keys(spark):
    source_rows = [
        film(1, "x", rating=None),
        film(101, "a"),
        film(102, "b"),
        film(201),
        film(201),
    ]
    dest_rows = [
        film(1, None, rating="x"),
        film(101, "b"),
        film(102, "a"),
        film(202),
        film(202),
    ]
    dfs = (
        table(spark, "films", [*rows, film(301)]) for rows in (source_rows, dest_rows)
    )
    ranges_df = reconcile.reconcile_key_ranges(*dfs, "film_id")
    expected = [(0, False), (100, False), (200, False), (300, True)]
    assert collect_sorted_rows(ranges_df, "range_start", "in_sync") == expected


def test_sampling_does_not_depend_on_row_order(spark, odd_folder):
    tables = read_tables_by_name(spark, odd_folder, *SOURCE_TABLES)
    shuffled_tables = {name: df.repartition(3) for name, df in tables.items()}
    expected, actual = (
        sampling.sample_catalogue(source, 0.5) for source in (tables, shuffled_tables)
    )
    assert all(
        collect_sorted_rows(expected[name]) == collect_sorted_rows(actual[name])
        for name in SOURCE_TABLES
    )
    full_sample = sampling.sample_catalogue(tables, 1.0)
    assert (
        full_sample["film_actors"].filter("film_id = 404 OR actor_id = 404").isEmpty()
    )

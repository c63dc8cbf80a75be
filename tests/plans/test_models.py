import pytest

from castlake.plans import documents, mart, stored_mart
from castlake.plans.views import MODELS, SOURCES, Models, build_model_dataframes
from castlake.plans.workflow import load_and_transform
from castlake.sources.load_state import is_initialized
from castlake.sources.parquet import (
    ParquetFolder,
    read_tables_by_name,
    read_table,
    read_tables,
)
from tests.odd_catalogue import SPECIAL_CHARS_TEXT
from tests.support import (
    at,
    film,
    get_executed_plan,
    collect_sorted_rows,
    stopped_at,
    table,
)


@pytest.fixture
def tables(spark, odd_folder):
    return read_tables(spark, odd_folder, "films", "film_actors", "actors")


def test_mart_aggregates_actor_names_and_orders_by_film_id(spark):
    films_df = table(
        spark, "films", [film(film_id) for film_id in (5, 4, 3, 2, 1)]
    ).repartition(3)
    actors_df = table(spark, "actors", [(1, "Zed"), (2, "Ada"), (3, "Ada")])
    film_actors_df = table(
        spark, "film_actors", [(1, 1), (1, 2), (2, 2), (2, 3), (4, 9), (5, 1), (5, 9)]
    )
    actual = mart.film_ratings(films_df, film_actors_df, actors_df).collect()
    expected = [(1, "Ada, Zed"), (2, "Ada, Ada"), (3, None), (4, None), (5, "Zed")]
    assert [(row.film_id, row.actors) for row in actual] == expected


def test_title_filter_is_pushed_down_to_scan(tables):
    plan = mart.specific_movie(tables[0])._jdf.queryExecution().sparkPlan()
    assert "EqualTo(title,Dunkirk)" in plan.collectLeaves().head().metadata().apply(
        "PushedFilters"
    )


def test_unused_actor_aggregation_is_pruned(tables):
    assert "collect_list" not in get_executed_plan(
        mart.film_ratings(*tables).select("rating_category")
    )


def test_published_views_match_model_dataframes(spark, warehouse, odd_folder, tables):
    warehouse.replace_all(read_tables_by_name(spark, odd_folder, *SOURCES))
    models = Models(warehouse).publish()
    for name, expected_df in build_model_dataframes(
        ParquetFolder(spark, odd_folder)
    ).items():
        assert models.read(name).dtypes == expected_df.dtypes
        assert collect_sorted_rows(models.read(name)) == collect_sorted_rows(
            expected_df
        )
    assert models.read("film_ratings").collect() == mart.film_ratings(*tables).collect()


def test_views_reflect_appends_and_are_replaced_on_republish(
    spark, warehouse, odd_folder
):
    warehouse.replace_all(
        read_tables_by_name(spark, odd_folder, "actors", "film_actors")
    )
    warehouse.replace("movies", read_table(spark, odd_folder, "films"))
    sources = {**SOURCES, "films": "movies"}
    models = Models(warehouse, sources=sources).publish()
    warehouse.append("movies", table(spark, "films", [film(500, "Dunkirk")]))
    assert collect_sorted_rows(models.read("specific_movie"), "film_id") == [
        (1,),
        (500,),
    ]
    assert (
        models.read("film_ratings").filter("film_id = 500").first().actors
        == "Ada Quilll"
    )

    version = warehouse.version("movies")
    Models(warehouse, SPECIAL_CHARS_TEXT, sources).publish()
    assert collect_sorted_rows(models.read("specific_movie"), "film_id") == [(4,)]
    assert warehouse.version("movies") == version


def test_models_are_not_built_after_failed_load(spark, warehouse, odd_folder):
    source = ParquetFolder(spark, odd_folder)
    with stopped_at("actors"):
        load_and_transform(source, warehouse)
    assert not is_initialized(warehouse)
    assert not any(
        spark.catalog.tableExists(warehouse.catalog_name(name)) for name in MODELS
    )
    assert load_and_transform(source, warehouse).are_published()


def test_interrupted_publish_preserves_previous_mart(spark, warehouse, tables):
    _, film_actors_df, actors_df = tables
    stored_mart.publish_tested_mart(
        table(spark, "films", [film(1)]), film_actors_df, actors_df, warehouse
    )
    films_df = table(
        spark, "films", [film(2), film(3, price=None), film(3), film(None)]
    )
    with stopped_at(stored_mart.PUBLISHED_MART):
        stored_mart.publish_tested_mart(films_df, film_actors_df, actors_df, warehouse)
    assert collect_sorted_rows(
        warehouse.read(stored_mart.PUBLISHED_MART), "film_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        warehouse.read(stored_mart.QUARANTINED_FILMS), "film_id", "failed_tests"
    ) == [
        (None, ["film_id_not_null"]),
        (3, ["film_id_unique"]),
        (3, ["price_not_null", "film_id_unique"]),
    ]


def test_incremental_refresh_writes_only_changed_films_and_is_idempotent(
    spark, warehouse, tables
):
    films_df, film_actors_df, actors_df = tables
    incremental_mart = stored_mart.IncrementalMart(warehouse, film_actors_df, actors_df)
    incremental_mart.initialize(films_df)
    changes_df = table(spark, "film_changes", [(1, at("01-01"), "I", *film(500))])
    incremental_mart.apply(changes_df)
    version = warehouse.version(stored_mart.CURRENT_MART)
    written_df = warehouse.read(stored_mart.CURRENT_MART, list(version.batches)[1:])
    assert collect_sorted_rows(written_df, "film_id", "actors") == [(500, "Ada Quilll")]
    incremental_mart.initialize(films_df)
    incremental_mart.apply(changes_df)
    assert warehouse.version(stored_mart.CURRENT_MART) == version


def test_only_successful_export_replaces_previous_export(
    spark, odd_folder, tables, tmp_path
):
    documents_df = documents.film_documents(
        *tables, read_table(spark, odd_folder, "film_category")
    )
    documents.export_documents(documents_df, str(tmp_path))
    documents.export_documents(documents_df.filter("film_id = 4"), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        documents.export_documents(
            documents_df.selectExpr("raise_error('stopped')"), str(tmp_path)
        )
    assert collect_sorted_rows(
        documents.read_documents(spark, str(tmp_path)), "title"
    ) == [(SPECIAL_CHARS_TEXT,)]

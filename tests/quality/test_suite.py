from collections import Counter

from pyspark.sql import functions as F

from castlake.catalogue import FILMS
from castlake.plans.mart import film_ratings_extended
from castlake.plans.views import build_model_dataframes
from castlake.quality import repair
from castlake.quality.suite import EqualRowcount, NotNull, Unique, quality_report
from castlake.sources.parquet import read_table
from tests.support import film, collect_sorted_rows, table


def test_valid_catalogue_errors_only_on_missing_extended_columns(spark, warehouse):
    films_df = table(spark, "films", [film(1)])
    film_actors_df = table(spark, "film_actors", [(1, 1)])
    actors_df = table(spark, "actors", [(1, "Ada")])
    warehouse.replace_all(
        {"films": films_df, "film_actors": film_actors_df, "actors": actors_df}
    )
    models = build_model_dataframes(warehouse)
    report = quality_report(spark, models.__getitem__).collect()
    assert Counter(row.status for row in report) == {"pass": 24, "error": 2}

    scores_df = table(spark, "film_scores")
    models["film_ratings"] = film_ratings_extended(
        films_df, film_actors_df, actors_df, scores_df
    )
    assert {
        row.status for row in quality_report(spark, models.__getitem__).collect()
    } == {"pass"}


def test_error_in_one_check_does_not_abort_other_checks(spark):
    df = spark.range(4).selectExpr("id DIV 2 AS half", "nullif(id, 0) AS gappy")
    tables = {
        "t": df.withColumn("broken", F.raise_error("unreadable")),
        "short": spark.range(1),
    }
    checks = [
        NotNull("t", "broken"),
        NotNull("t", "gappy"),
        NotNull("t", "half"),
        Unique("t", "half"),
        Unique("absent", "id"),
        EqualRowcount("t", "short"),
    ]
    report = quality_report(spark, tables.__getitem__, checks).collect()
    assert [(row.failures, row.status) for row in report] == [
        (None, "error"),
        (1, "fail"),
        (0, "pass"),
        (2, "fail"),
        (None, "error"),
        (3, "fail"),
    ]


def test_enforce_constraints_is_idempotent(spark, warehouse, odd_folder):
    repair.enforce_constraints(
        read_table(spark, odd_folder, "dest_films"), FILMS, warehouse
    )
    repaired_df = warehouse.read("films")
    assert collect_sorted_rows(repaired_df.filter("film_id = 500"), "rating") == [
        ("ALL" + " " * 7,)
    ]
    repair.enforce_constraints(repaired_df, FILMS, warehouse)
    assert collect_sorted_rows(warehouse.read("films")) == collect_sorted_rows(
        repaired_df
    )

"""Test that the models beat their baselines on held-out rows without data leakage."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from castlake.learning import films, queries, recommendations, scores
from castlake.learning.evaluation import is_held_out
from castlake.sources.parquet import read_table, read_tables
from tests.odd_catalogue import FILMS
from tests.support import get_test_data_path, duck, film, collect_sorted_rows, table

BANDS = {"Excellent", "Good", "Average", "Poor"}


@pytest.fixture
def folder():
    return get_test_data_path("sf0.01")


def replace_held_out_values(df, key, column, value):
    """Set ``column`` to ``value`` in every held-out row where the column is positive."""
    replaced = F.when(is_held_out(key) & (F.col(column) > 0), F.lit(value)).otherwise(
        F.col(column)
    )
    return df.withColumn(column, replaced.cast(df.schema[column].dataType))


def test_price_model_beats_baseline_without_leakage(spark, folder):
    films_df, categories_df = read_tables(spark, folder, "films", "film_category")
    predictions_df, evaluation = films.estimate_missing_prices(films_df, categories_df)
    predictions_pdf = predictions_df.toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    median_error = np.median(abs(test.price - test.estimated_price))
    baseline = np.median(abs(test.price - np.median(train.price)))
    assert len(test) >= 500 and median_error <= baseline * Decimal("0.8")
    assert evaluation[1:] == pytest.approx(
        (float(median_error), float(baseline), len(test)), abs=0.05
    )

    perturbed_df = replace_held_out_values(films_df, "film_id", "price", 500)
    rerun_df = films.estimate_missing_prices(perturbed_df, categories_df).rows
    assert collect_sorted_rows(rerun_df.drop("price")) == collect_sorted_rows(
        predictions_df.drop("price")
    )


def test_price_model_handles_high_cardinality_categories(spark):
    ids_df = spark.range(1, 30_006)
    num_categories = 6001
    films_df = ids_df.selectExpr(
        "id AS film_id",
        "DATE '2020-01-01' AS release_date",
        "'ALL' AS rating",
        "4.0 AS user_rating",
        f"CAST(1 + pmod(hash(id % {num_categories}), 40) AS DECIMAL(5, 2)) AS price",
    )
    name_expr = f"concat('kind ', id % {num_categories}) AS category_name"
    categories_df = ids_df.selectExpr("id AS category_id", "id AS film_id", name_expr)
    _, evaluation = films.estimate_missing_prices(films_df, categories_df)
    assert evaluation.model < 0.5 and evaluation.baseline >= 9


def test_query_reports_model_and_baseline_error(spark, odd_folder, capsys):
    metadata = (
        queries.predict_scores(spark, odd_folder).schema["predicted_score"].metadata
    )
    assert (
        f"{metadata['model']} against a baseline of {metadata['baseline']}"
        in metadata["comment"]
    )
    assert metadata["comment"] in capsys.readouterr().err


def test_rating_classifier_beats_baseline_without_leakage(spark, folder):
    films_df, categories_df = read_tables(spark, folder, "films", "film_category")
    predictions_df, evaluation = films.predict_rating_category(films_df, categories_df)
    predictions_pdf = predictions_df.toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    accuracy = (test.actual_category == test.predicted_category).mean()
    baseline = (test.actual_category == train.actual_category.mode()[0]).mean()
    assert len(test) >= 500 and accuracy >= baseline + 0.05
    assert evaluation[1:] == pytest.approx((accuracy, baseline, len(test)))

    perturbed_df = replace_held_out_values(films_df, "film_id", "user_rating", 1)
    rerun_df = films.predict_rating_category(perturbed_df, categories_df).rows
    columns = ("film_id", "predicted_category")
    assert collect_sorted_rows(rerun_df, *columns) == collect_sorted_rows(
        predictions_df, *columns
    )


@pytest.mark.parametrize(
    "rows",
    [FILMS, [film(1), film(5)], [film(5), film(6, price=None, score=None)]],
    ids=len,
)
def test_predicts_every_film_with_little_or_no_training_data(spark, rows):
    films_df = table(spark, "films", rows)
    categories_df = table(spark, "film_category")
    prices = films.estimate_missing_prices(films_df, categories_df).rows.collect()
    ratings = films.predict_rating_category(films_df, categories_df).rows.collect()
    assert len(prices) == len(ratings) == len(rows)
    assert all(
        Decimal("0.01") <= row.estimated_price <= Decimal("999.99") for row in prices
    )
    assert all((row.split == "unpriced") == ((row.price or 0) <= 0) for row in prices)
    assert all(row.predicted_category in BANDS for row in ratings)
    assert all(
        (row.split == "unscored") == (row.actual_category is None) for row in ratings
    )


def test_score_model_beats_baseline_without_leakage(spark, folder):
    scores_df = read_table(spark, folder, "film_scores").where("score BETWEEN 1 AND 5")
    predictions_df, evaluation = scores.predict_scores(scores_df)
    valid_pdf = scores_df.dropna().distinct().toPandas().astype({"score": float})
    test_pdf = predictions_df.toPandas().astype({"score": float})
    assert sorted(test_pdf.score_id) == sorted(
        valid_pdf.score_id[valid_pdf.score_id % 5 == 0]
    )
    rmse = np.sqrt(((test_pdf.score - test_pdf.predicted_score) ** 2).mean())
    baseline = np.sqrt(
        (
            (test_pdf.score - valid_pdf.score[valid_pdf.score_id % 5 != 0].mean()) ** 2
        ).mean()
    )
    assert test_pdf.predicted_score.between(1, 5).all() and rmse <= 0.85 * baseline
    assert evaluation[1:3] == pytest.approx((rmse, baseline), rel=1e-4)

    rerun_df = scores.predict_scores(
        replace_held_out_values(scores_df, "score_id", "score", 1)
    ).rows
    predictions = (
        dict(collect_sorted_rows(df, "score_id", "predicted_score"))
        for df in (rerun_df, predictions_df)
    )
    assert next(predictions) == pytest.approx(next(predictions))


def test_cold_start_prediction_falls_back_to_global_mean(spark, odd_folder):
    cold_start_row = (
        queries.predict_scores(spark, odd_folder).where("user_id = 3").first()
    )
    assert cold_start_row.predicted_score == pytest.approx(
        np.mean([4.5, 1, 2, 4.4, 5, 3]), abs=1e-4
    )


def load_user_film_pairs(data_dir, held_out):
    sql = f"""
    SELECT DISTINCT user_id, film_id FROM film_scores SEMI JOIN films USING (film_id)
    WHERE user_id IS NOT NULL AND score BETWEEN 1 AND 5 AND (score_id % 5 = 0) = {held_out}
    """
    return set(duck(data_dir).execute(sql).fetchall())


def validate_recommendations(rows, train_pairs):
    """Assert that each user has a full, ranked list of unseen films and return the (user, film) pairs."""
    recs_by_user = defaultdict(list)
    candidate_films = {film_id for _, film_id in train_pairs}
    for user, rank, film_id, score in rows:
        recs_by_user[user].append((rank, film_id, score))
    for user, seen_count in Counter(user for user, _ in train_pairs).items():
        recs = recs_by_user.pop(user, [])
        expected_count = min(10, len(candidate_films) - seen_count)
        assert [rank for rank, _, _ in recs] == list(range(1, expected_count + 1))
        assert (
            len({film_id for _, film_id, _ in recs} & candidate_films) == expected_count
        )
        assert recs == sorted(recs, key=lambda rec: -rec[2])
    recommended = {(user, film_id) for user, _, film_id, _ in rows}
    assert not recs_by_user and not recommended & train_pairs
    return recommended


def test_recommendation_recall_and_coverage_against_popularity_baseline(spark, folder):
    train_pairs = load_user_film_pairs(folder, False)
    test_pairs = load_user_film_pairs(folder, True)
    recommended = validate_recommendations(
        collect_sorted_rows(queries.recommend_films(spark, folder)), train_pairs
    )
    users_per_film = Counter(film_id for _, film_id in train_pairs)
    popular_films = sorted(
        users_per_film, key=lambda film_id: (-users_per_film[film_id], film_id)
    )
    baseline = {
        pair
        for user in {user for user, _ in train_pairs}
        for pair in [
            (user, film_id)
            for film_id in popular_films[:200]
            if (user, film_id) not in train_pairs
        ][:10]
    }
    assert len(recommended & test_pairs) >= 0.9 * len(baseline & test_pairs)
    assert len({film_id for _, film_id in recommended}) >= 2 * len(
        {film_id for _, film_id in baseline}
    )


def test_recommends_remaining_films_when_few_are_unseen(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 7)
    train_pairs = (
        {(1, film_id) for film_id in range(40)}
        | {(2, film_id) for film_id in range(37)}
        | {(3, 0), (4, 39)}
    )
    train_df = spark.createDataFrame(
        sorted(train_pairs), "user_id bigint, film_id bigint"
    )
    films_df = table(spark, "films", map(film, range(50)))
    validate_recommendations(
        collect_sorted_rows(recommendations.recommend_films(train_df, films_df)),
        train_pairs,
    )

"""Jobs that run the models on a folder of catalogue tables and report their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from castlake.learning import films, recommendations, scores
from castlake.learning.evaluation import is_held_out
from castlake.plans.scores import is_valid_score
from castlake.sources.parquet import read_table, read_tables
from castlake.sources.warehouse import Warehouse


def estimate_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every film's price, for imputing prices that are missing or not positive."""
    tables = read_tables(spark, folder, "films", "film_category")
    return films.estimate_missing_prices(*tables).reported()


def predict_rating_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every film's rating category, so that unscored films need not default to poor."""
    tables = read_tables(spark, folder, "films", "film_category")
    return films.predict_rating_category(*tables).reported()


def predict_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each held-out score with the prediction for its user and film."""
    return scores.predict_scores(read_table(spark, folder, "film_scores")).reported()


def recommend_films(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return ten recommendations per user, trained without the held-out test scores."""
    catalogue, film_scores = read_tables(spark, folder, "films", "film_scores")
    training = film_scores.filter(is_valid_score() & ~is_held_out("score_id"))
    recommended = recommendations.recommend_films(training, catalogue)
    return Warehouse.temporary(spark, recommendations=recommended).read(
        "recommendations"
    )

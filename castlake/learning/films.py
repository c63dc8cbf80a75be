"""Predict a film's price or rating category from its other attributes.

Both models are ridge regressions on binary features, such as a category or a release year bucket.
Each feature has its own weight, so effects need not be linear, and a missing value is a separate
feature. The weights are stored in a DataFrame and fitted iteratively with joins and aggregations,
so there is no limit on the number of features.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.catalogue import PRICE
from castlake.execution import create_small_df
from castlake.functions.labels import rating_category
from castlake.functions.numbers import floor_to_multiple
from castlake.functions.text import normalize_text
from castlake.learning.evaluation import Predictions, evaluate, is_held_out
from castlake.operators.joins import join_summary
from castlake.sources.scratch import Scratch, materialize

# Polyak's heavy-ball method. With this step size and momentum, each iteration roughly halves the
# remaining error.
_SWEEPS, _STEP, _MOMENTUM = 6, 2.0, 0.25
# L2 regularization: equivalent to this many extra films per feature on which it had no effect.
_SHRINKAGE = 0.25
# Weights are quantized to multiples of this, so sums are exact and task retries are deterministic.
_WEIGHT_UNIT = 2.0**-20

_YEARS_PER_BUCKET = 3
_PRICE_BUCKETS_PER_DOUBLING = 4

_PRICE_RANGE = (Decimal("0.01"), Decimal("999.99"))
# A price that differs from its preliminary estimate by more than this factor is treated as a typo.
_OUTLIER_FACTOR = 3

# Default predictions when the training set is empty.
_FALLBACK_PRICE, _FALLBACK_SCORE = 10.0, 3.0


def estimate_missing_prices(films: DataFrame, categories: DataFrame) -> Predictions:
    """Return each film's ``split`` and ``estimated_price``. Non-positive prices count as missing.

    The model is fitted on log price.
    """
    price = F.col("price")
    examples = films.withColumn("split", _assign_split(price > 0, "unpriced"))
    training = examples.filter(F.col("split") == "train").withColumn(
        "label", F.log(price)
    )
    features = _extract_features(
        films, categories, _hash_feature("score", F.floor(F.col("user_rating") * 2))
    )
    fitted = _fit_predict(
        features, training, math.log(_FALLBACK_PRICE), math.log(_OUTLIER_FACTOR)
    )

    min_price, max_price = (F.lit(bound) for bound in _PRICE_RANGE)
    estimate = F.least(F.greatest(F.exp("fitted"), min_price), max_price).cast(PRICE)
    predictions = examples.join(fitted, "film_id").select(
        "film_id", "split", "price", estimate.alias("estimated_price")
    )
    median_price = training.agg(_median(price)).first()[0]
    evaluation = evaluate(
        predictions.filter(F.col("split") == "test"),
        "median absolute error",
        model=_median(F.abs(price - F.col("estimated_price"))),
        baseline=_median(F.abs(price - F.lit(median_price))),
    )
    return Predictions(predictions, evaluation)


def predict_rating_category(films: DataFrame, categories: DataFrame) -> Predictions:
    """Return each film's ``split`` and its actual and predicted rating category.

    The categories are ordinal, so the model predicts the numeric score and then buckets it.
    """
    has_score = F.isnotnull("user_rating")
    examples = films.withColumn("split", _assign_split(has_score, "unscored"))
    training = examples.filter(F.col("split") == "train").withColumn(
        "label", F.col("user_rating")
    )
    price_bucket = _hash_feature(
        "price", F.floor(F.log2("price") * _PRICE_BUCKETS_PER_DOUBLING)
    )
    fitted = _fit_predict(
        _extract_features(films, categories, price_bucket), training, _FALLBACK_SCORE
    )
    predictions = examples.join(fitted, "film_id").select(
        "film_id",
        "split",
        F.when(has_score, rating_category()).alias("actual_category"),
        rating_category("fitted").alias("predicted_category"),
    )
    majority_class = training.agg(
        F.mode(rating_category(), deterministic=True)
    ).first()[0]
    actual = F.col("actual_category")
    evaluation = evaluate(
        predictions.filter(F.col("split") == "test"),
        "accuracy",
        model=F.avg((actual == F.col("predicted_category")).cast("int")),
        baseline=F.avg((actual == F.lit(majority_class)).cast("int")),
    )
    return Predictions(predictions, evaluation)


def _assign_split(has_label: Column, unlabeled_split: str) -> Column:
    labeled_split = F.when(is_held_out("film_id"), "test").otherwise("train")
    return F.when(has_label, labeled_split).otherwise(unlabeled_split)


def _hash_feature(name: str, value: Column) -> Column:
    return F.xxhash64(F.lit(name), value)


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)


def _extract_features(
    films: DataFrame, categories: DataFrame, extra_feature: Column
) -> DataFrame:
    """Return one row per ``film_id`` and hashed feature (``trait``)."""
    year_bucket = _hash_feature(
        "years", floor_to_multiple(F.year("release_date"), _YEARS_PER_BUCKET)
    )
    film_features = F.array(
        year_bucket,
        _hash_feature("certificate", normalize_text("rating")),
        extra_feature,
    )
    category = normalize_text("category_name")
    # A film's first category is more informative than those added later.
    main_category = _hash_feature("main category", F.min_by(category, "category_id"))
    return (
        films.select("film_id", F.explode(film_features).alias("trait"))
        .union(
            categories.select("film_id", _hash_feature("category", category)).distinct()
        )
        .union(categories.groupBy("film_id").agg(main_category))
    )


def _fit_predict(
    features: DataFrame,
    training: DataFrame,
    fallback: float,
    max_residual: float = math.inf,
) -> DataFrame:
    """Fit the model to the training films' ``label`` and return a ``fitted`` value for every film.

    Each iteration distributes a film's residual across its features. Once the first half of the
    iterations has produced a rough fit, residuals beyond ``max_residual`` are zeroed as outliers.
    """
    labels = training.select("film_id", F.col("label").cast("double"))
    mean = labels.agg(F.coalesce(F.avg("label"), F.lit(fallback))).first()[0]
    residual = F.first("label") - mean - F.sum("weight")
    weight = F.first("weight")
    descent_direction = (F.sum("error") - _SHRINKAGE * weight) / (
        F.sum("traits") + _SHRINKAGE
    )
    step = (
        F.rint((_STEP * descent_direction + _MOMENTUM * F.first("step")) / _WEIGHT_UNIT)
        * _WEIGHT_UNIT
    )

    with Scratch(features.sparkSession) as scratch:
        features = scratch.materialize(features.join(labels, "film_id", "left"))
        weights = create_small_df(
            features.sparkSession, [], "trait bigint, weight double, step double"
        )
        for iteration in range(_SWEEPS):
            threshold = max_residual if 2 * iteration >= _SWEEPS else math.inf
            inlier_residual = (
                F.when(F.abs(residual) <= threshold, residual)
                .otherwise(0)
                .alias("error")
            )
            with_weights = features.dropna().join(weights, "trait", "left").fillna(0)
            residuals = with_weights.groupBy("film_id").agg(
                inlier_residual, F.count("*").alias("traits")
            )
            by_feature = join_summary(with_weights, residuals, ["film_id"]).groupBy(
                "trait"
            )
            weights = scratch.materialize(
                by_feature.agg(weight + step, step).toDF(*weights.columns)
            )
        fitted = (F.zeroifnull(F.sum("weight")) + mean).alias("fitted")
        return materialize(
            features.join(weights, "trait", "left").groupBy("film_id").agg(fitted)
        )

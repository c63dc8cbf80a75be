"""Reports on users and their film scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.numbers import exact_mean, floor_to_multiple
from castlake.functions.times import completed_years
from castlake.plans.scores import valid_scores
from castlake.reports.films import film_categories

_PLAUSIBLE_AGES = (0, 109)

# 2 ** 13 HyperLogLog registers give a standard error of 1.2%.
_SKETCH_BITS = 13


def select_columns(users: DataFrame, columns: Sequence[str], as_of: date) -> DataFrame:
    """Select user columns, which may include the derived ``name`` and ``age`` on ``as_of``."""
    has_name = F.coalesce("first_name", "last_name").isNotNull()
    derived_columns = {
        "name": F.when(has_name, F.concat_ws(" ", "first_name", "last_name")),
        "age": completed_years(F.col("date_of_birth"), F.lit(as_of)),
    }
    return users.withColumns(derived_columns).select(*columns)


def audience_by_age(
    scores: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate score count, distinct users and mean score by category and 10-year age group.

    Implausible ages get a null age group.
    """
    age = F.year("scored_at") - F.col("birth_year")
    age_group = F.when(age.between(*_PLAUSIBLE_AGES), floor_to_multiple(age, 10))
    birth_years = users.select(
        F.col("id").alias("user_id"), F.year("date_of_birth").alias("birth_year")
    )
    return (
        valid_scores(scores, "user_id", "film_id", "score", "scored_at")
        .join(birth_years, "user_id")
        .select("user_id", "film_id", "score", age_group.alias("age_group"))
        .join(film_categories(categories), "film_id")
        .groupBy("category_name", "age_group")
        .agg(
            F.count("*").alias("score_count"),
            F.count_distinct("user_id").alias("user_count"),
            exact_mean("score").alias("mean_score"),
        )
    )


def approx_audience(
    scores: DataFrame, categories: DataFrame, window_days: int = 28
) -> DataFrame:
    """Count scores and approximate distinct users over the trailing ``window_days`` days.

    Returns one row per category and day with scores. Users are pre-aggregated into one HyperLogLog
    sketch per film and day, so a heavily scored film contributes only a few rows to the category
    join. The daily and rolling aggregations then only merge sketches.
    """
    day = F.col("scored_at").cast("date").alias("day")
    daily = (
        scores.select("score_id", "user_id", "film_id", day)
        .dropna()
        .distinct()
        .groupBy("film_id", "day")
        .agg(
            F.count("*").alias("scores"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
        .join(film_categories(categories), "film_id")
        .groupBy("category_name", "day")
        .agg(F.sum("scores").alias("scores"), F.hll_union_agg("users").alias("users"))
    )
    category_window = Window.partitionBy("category_name").orderBy(F.unix_date("day"))
    rolling_window = category_window.rangeBetween(1 - window_days, 0)
    return daily.select(
        "category_name",
        F.col("day").alias("score_date"),
        F.sum("scores").over(rolling_window).alias("score_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(rolling_window)).alias(
            "user_estimate"
        ),
    )

"""Reports on films, their categories and their actors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.labels import rating_category
from castlake.functions.numbers import exact_mean, floor_to_multiple, safe_divide
from castlake.operators.grouping import count_per_key, top_per_key
from castlake.plans.mart import actor_count, cast_lists
from castlake.plans.scores import valid_scores
from castlake.sources.scratch import materialize


def film_categories(categories: DataFrame) -> DataFrame:
    """Return distinct film and category name pairs. Names are compared exactly."""
    return categories.select("film_id", "category_name").distinct()


def actor_summary(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each actor's film count, career span, mean rating and ``top_n`` titles by rating."""
    actor_films = film_actors.join(films, "film_id")
    actor_stats = actor_films.groupBy("actor_id").agg(
        F.count("*").alias("film_count"),
        F.count_if(rating_category() == "Excellent").alias("excellent_count"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        exact_mean("user_rating").alias("mean_user_rating"),
    )
    rated_films = actor_films.filter(F.isnotnull("user_rating"))
    ranked_titles = F.sort_array(F.collect_list(F.struct("place", "title")))["title"]
    best_titles = (
        top_per_key(
            rated_films, ["actor_id"], [F.desc("user_rating"), "film_id"], top_n
        )
        .groupBy("actor_id")
        .agg(F.array_join(ranked_titles, " | ").alias("best_titles"))
    )
    return (
        actors.join(actor_stats, "actor_id", "left")
        .join(best_titles, "actor_id", "left")
        .fillna({"film_count": 0, "excellent_count": 0})
    )


def category_ratings(films: DataFrame, categories: DataFrame) -> DataFrame:
    """Return film count, share of the category and mean price per category and rating band."""
    band_stats = (
        film_categories(categories)
        .join(films, "film_id")
        .groupBy("category_name", rating_category().alias("rating_category"))
        .agg(F.count("*").alias("film_count"), exact_mean("price").alias("mean_price"))
    )
    share = F.col("film_count") / F.sum("film_count").over(
        Window.partitionBy("category_name")
    )
    return band_stats.select(
        "category_name",
        "rating_category",
        "film_count",
        share.alias("share"),
        "mean_price",
    )


def top_films_per_category(
    films: DataFrame,
    film_actors: DataFrame,
    actors: DataFrame,
    categories: DataFrame,
    scores: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each category's top-rated films with their casts, breaking ties by most scores.

    Cast lists are built only for the selected films.
    """
    score_counts = count_per_key(
        valid_scores(scores, "film_id"), ["film_id"], "score_count"
    )
    candidates = (
        films.filter(F.isnotnull("user_rating"))
        .join(score_counts, "film_id", "left")
        .fillna({"score_count": 0})
        .join(film_categories(categories), "film_id")
    )
    order_by = [F.desc("user_rating"), F.desc("score_count"), "film_id"]
    columns = [
        "category_name",
        "place",
        "film_id",
        "title",
        "user_rating",
        "score_count",
    ]
    top_films = materialize(
        top_per_key(candidates, ["category_name"], order_by, top_n).select(columns)
    )
    casts = cast_lists(film_actors.join(top_films, "film_id", "left_semi"), actors)
    return top_films.join(casts, "film_id", "left").select(*columns, "actors")


def catalog_subtotals(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Compute a cube of totals over decade, content rating and rating band.

    ``total_level`` is the grouping ID, which adds 4, 2 and 1 respectively for each rolled-up
    dimension. The cube runs on pre-aggregated totals to avoid expanding each film into eight rows.
    """
    dimensions = {
        "decade": floor_to_multiple(F.year("release_date"), 10),
        "rating": F.col("rating"),
        "rating_category": rating_category(),
    }
    base_totals = (
        actor_count(films, film_actors)
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(
            F.count("*").alias("films"),
            F.sum("actor_count").alias("links"),
            F.sum("price").alias("prices"),
            F.sum("user_rating").alias("ratings"),
            F.count("user_rating").alias("rated"),
        )
    )
    totals = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("films").alias("film_count"),
        F.sum("links").alias("link_count"),
        F.sum("prices").cast("decimal(22,2)").alias("total_price"),
        safe_divide(F.sum("ratings"), F.sum("rated")).alias("mean_user_rating"),
    )
    return totals.selectExpr("total_level", "* EXCEPT (total_level)")

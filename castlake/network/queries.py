"""Actor network queries over a directory of catalogue tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.network import costars, standing
from castlake.sources.parquet import read_tables
from castlake.sources.scratch import materialize


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return actor pairs with at least two shared films, and the mean rating of those films."""
    return costars.costar_pairs(*_read_network_tables(spark, folder))


def costar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each actor's connected component in the co-star graph, to identify isolated groups."""
    return costars.costar_components(*_read_network_tables(spark, folder))


def actor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each credited actor's PageRank in the network of shared films."""
    return standing.actor_influence(
        costars.filter_valid_links(*_read_network_tables(spark, folder))
    )


def actor_separation(
    spark: SparkSession, folder: str, num_sources: int = 100
) -> DataFrame:
    """Return degrees of separation from the most credited actors, or null if unreachable."""
    films, links, actors = _read_network_tables(spark, folder)
    named_actors = actors.filter(F.col("actor_name") != standing.STAND_IN_NAME)
    edges = materialize(costars.filter_valid_links(films, links, named_actors))
    distances = standing.actor_separation(
        edges, standing.top_actors_by_credits(edges, num_sources)
    )
    return actors.select("actor_id").join(distances, "actor_id", "left")


def _read_network_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "films", "film_actors", "actors")

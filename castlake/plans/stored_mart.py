"""Materialize the mart as a table so that readers avoid recomputing its joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.catalogue import FILMS
from castlake.operators.checks import failed_tests
from castlake.plans.mart import build_film_mart
from castlake.replication.changes import FilmReplica
from castlake.sources.scratch import materialized
from castlake.sources.warehouse import Warehouse

PUBLISHED_MART = "published_film_ratings"
QUARANTINED_FILMS = "withheld_films"
CURRENT_MART = "current_film_ratings"


def publish_tested_mart(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame, warehouse: Warehouse
) -> None:
    """Publish the mart for films that have no null columns and a unique ``film_id``.

    Failing rows are quarantined first, with their ``failed_tests``. Readers see the previous mart
    until the new one is complete.
    """
    with materialized(
        failed_tests(films, not_null=FILMS.columns, unique="film_id")
    ) as tested:
        is_valid = F.size("failed_tests") == 0
        warehouse.replace(QUARANTINED_FILMS, tested.filter(~is_valid))
        valid_films = tested.filter(is_valid).select(FILMS.columns)
        warehouse.replace(
            PUBLISHED_MART, build_film_mart(valid_films, film_actors, actors)
        )


class IncrementalMart(FilmReplica):
    """A materialized mart updated from a film change feed, assuming static casts and actors.

    Each run builds cast lists for the changed films only, and writes only their rows.
    """

    def __init__(self, warehouse: Warehouse, film_actors: DataFrame, actors: DataFrame):
        super().__init__(warehouse, CURRENT_MART)
        self._links, self._actors = film_actors, actors

    def _first_rows(self, films: DataFrame) -> DataFrame:
        return build_film_mart(films, self._links, self._actors)

    def _changed_rows(self, films: DataFrame) -> DataFrame:
        film_actors = self._links.join(
            films.filter(~F.col("deleted")), "film_id", "left_semi"
        )
        return build_film_mart(films, film_actors, self._actors)

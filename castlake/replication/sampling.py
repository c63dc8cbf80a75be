"""Sample the catalogue for test environments, preserving referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1_000_000


def sample_catalogue(
    tables: Mapping[str, DataFrame], fraction: float = 0.1, seed: int = 0
) -> dict[str, DataFrame]:
    """Sample a fraction of films and users, with those films' categories, actor links and actors.

    Sampling is based on a hash of the key, so it is deterministic and child rows can be filtered
    during the scan, before the semi join that checks their parent rows exist.
    """

    def is_sampled(table: str, key: str) -> Column:
        bucket = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(table), key), F.lit(_HASH_BUCKETS)
        )
        return bucket < round(fraction * _HASH_BUCKETS)

    def filter_to_sampled_films(table: str) -> DataFrame:
        df = tables[table].filter(is_sampled("films", "film_id"))
        return df.join(films, "film_id", "left_semi")

    films = tables["films"].filter(is_sampled("films", "film_id"))
    film_actors = filter_to_sampled_films("film_actors")
    actor_ids = film_actors.select("actor_id").distinct()
    sampled_tables = {
        "users": tables["users"].filter(is_sampled("users", "id")),
        "films": films,
        "film_category": filter_to_sampled_films("film_category"),
        "actors": tables["actors"].join(actor_ids, "actor_id", "left_semi"),
        "film_actors": film_actors.join(tables["actors"], "actor_id", "left_semi"),
    }
    return {
        table: df.select(tables[table].columns) for table, df in sampled_tables.items()
    }

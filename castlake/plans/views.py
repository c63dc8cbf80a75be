"""Models defined as catalog views, which store no data and always reflect the current tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from castlake.functions.labels import rating_category_sql
from castlake.functions.sql_text import quote_literal
from castlake.plans.mart import DEFAULT_TITLE
from castlake.sources import Source
from castlake.sources.warehouse import Warehouse

# Maps each logical source name to its warehouse table.
SOURCES = {"films": "films", "actors": "actors", "film_actors": "film_actors"}

# A model may reference the sources and any earlier model. The catalog stores views as SQL text, so
# the mart is defined both here and in ``mart.py``; tests verify that the two match.
MODELS = {
    "films_view": "SELECT * FROM {films}",
    "actors_view": "SELECT * FROM {actors}",
    "film_actors_view": "SELECT * FROM {film_actors}",
    "film_ratings": """
        WITH casts AS (
            SELECT film_id, array_join(sort_array(collect_list(actor_name)), ', ') AS actors
            FROM {film_actors_view} JOIN {actors_view} USING (actor_id)
            WHERE actor_name IS NOT NULL
            GROUP BY film_id
        )
        SELECT films.*, {rating_category} AS rating_category, casts.actors
        FROM {films_view} AS films LEFT JOIN casts USING (film_id)
        ORDER BY film_id NULLS LAST
    """,
    "specific_movie": "SELECT * FROM {films_view} WHERE title = {title}",
}


class Models:
    """Model views for one warehouse. Also a source that resolves sources and models by name."""

    def __init__(
        self,
        warehouse: Warehouse,
        title: str = DEFAULT_TITLE,
        sources: Mapping[str, str] = SOURCES,
        definitions: Mapping[str, str] = MODELS,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.title = title
        self.sources = sources
        self.definitions = definitions

    def publish(self) -> "Models":
        """Create or replace every view in dependency order, without copying data."""
        refs = {
            source: self.warehouse.register(table)
            for source, table in self.sources.items()
        }
        params = {
            "title": quote_literal(self.title),
            "rating_category": rating_category_sql(),
        }
        for model, definition in self.definitions.items():
            query = definition.format(**refs, **params)
            refs[model] = self.warehouse.catalog_name(model)
            self.spark.sql(f"CREATE OR REPLACE VIEW {refs[model]} AS {query}")
        return self

    def are_published(self) -> bool:
        view_names = map(self.warehouse.catalog_name, self.definitions)
        return all(map(self.spark.catalog.tableExists, view_names))

    def read(self, table: str) -> DataFrame:
        if table in self.sources:
            return self.warehouse.read(self.sources[table])
        return self.spark.table(self.warehouse.catalog_name(table))


def build_model_dataframes(
    source: Source, title: str = DEFAULT_TITLE
) -> dict[str, DataFrame]:
    """Return DataFrames for the sources and the models :class:`Models` publishes, keyed by name.

    No warehouse or catalog is required, so models can be tested without copying data.
    """
    dfs = {name: source.read(table) for name, table in SOURCES.items()}
    params = {"title": ":title", "rating_category": rating_category_sql()}
    for model, definition in MODELS.items():
        query = definition.format(**{name: f"{{{name}}}" for name in dfs}, **params)
        dfs[model] = source.spark.sql(query, {"title": title}, **dfs)
    return dfs

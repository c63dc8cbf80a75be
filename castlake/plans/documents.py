"""Films denormalized into nested JSON documents, for consumers that cannot run joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from castlake.catalogue import ACTORS, FILMS, TEXT
from castlake.sources.files import Folder

DOCUMENT_SCHEMA = FILMS.schema.add("cast_members", ArrayType(ACTORS.schema)).add(
    "categories", ArrayType(TEXT)
)

_VERSION_PREFIX = "edition-"
_COMPLETE = "_COMPLETE"


def film_documents(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame, categories: DataFrame
) -> DataFrame:
    """Nest each film's matched actors (in key order) and sorted categories as non-null arrays."""
    cast_members = F.sort_array(F.collect_list(F.struct(*ACTORS.columns))).alias(
        "cast_members"
    )
    category_names = F.sort_array(F.collect_set("category_name")).alias("categories")
    casts = film_actors.join(actors, "actor_id").groupBy("film_id").agg(cast_members)
    return (
        films.join(casts, "film_id", "left")
        .join(categories.groupBy("film_id").agg(category_names), "film_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("cast_members", "categories")
            }
        )
    )


def export_documents(documents: DataFrame, path: str) -> str:
    """Write the documents as JSON Lines to a new version under ``path`` and return its path.

    Readers see the previous version until the completion marker is written.
    """
    folder = Folder(documents.sparkSession, path)
    version_numbers = [
        int(name.removeprefix(_VERSION_PREFIX)) for name in _list_versions(folder)
    ]
    version = f"{_VERSION_PREFIX}{max(version_numbers, default=0) + 1:06d}"
    documents.write.json(f"{folder.path}/{version}", ignoreNullFields=False)
    folder.write_text(f"{version}/{_COMPLETE}", "")
    return f"{folder.path}/{version}"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version of the export, failing on malformed records."""
    folder = Folder(spark, path)
    for version in reversed(_list_versions(folder)):
        if folder.exists(f"{version}/{_COMPLETE}"):
            return spark.read.json(
                f"{folder.path}/{version}", DOCUMENT_SCHEMA, mode="FAILFAST"
            )
    raise FileNotFoundError(f"no complete export in {path}")


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_VERSION_PREFIX)]

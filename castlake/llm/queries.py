"""Queries that run each corpus operator on a folder of Parquet tables and report per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.execution import create_small_df
from castlake.llm.decontamination import find_leaks
from castlake.llm.language import identify_languages, train_language_model
from castlake.llm.license_templates import FAMILY_NAMES, TEMPLATES
from castlake.llm.licenses import scan_licenses
from castlake.llm.minhash import MinHashConfig, cluster_near_duplicates
from castlake.llm.mixing import DatasetMix, MixConfig, cyclic_weights
from castlake.llm.neighbours import find_nearest_neighbours
from castlake.llm.spans import count_covered_words, remove_spans
from castlake.llm.substrings import find_repeats
from castlake.llm.toxicity import score_toxicity, train_toxicity_model
from castlake.llm.urls import ALLOW, BLOCK, classify_urls
from castlake.llm.words import VERBATIM
from castlake.sources.parquet import ParquetFolder

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SOURCE_MIX = MixConfig(cyclic_weights(5, 2, 1), volume=1.0, max_epochs=3)
TOXIC_FROM = 0.7


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count and benchmark matches, by 10-gram overlap."""
    scanned = find_leaks(
        *_read_tables(spark, folder, "documents", "benchmark"), window=10
    )
    return scanned.select(
        "doc_id",
        "n_words",
        count_covered_words(scanned.leaks).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    (docs,) = _read_tables(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    n_spans = F.size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, with recall measured on a sample."""
    (vectors,) = _read_tables(spark, folder, "embeddings")
    result = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )
    return result.neighbours.withColumn("sample_recall", F.lit(result.recall))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 13-word passages that occur in an earlier one."""
    (docs,) = _read_tables(spark, folder, "documents")
    scanned = find_repeats(docs.select("doc_id", "text"), window=13)
    deduped = F.array_join(
        VERBATIM.split(remove_spans(scanned.text, scanned.repeats)), " "
    )
    n_removed = count_covered_words(scanned.repeats).alias("n_removed")
    return scanned.select(
        "doc_id", "n_words", n_removed, F.sha2(deduped, 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page against ``URL_RULES``, matching on the host as written."""
    (pages,) = _read_tables(spark, folder, "pages")
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(pages.select("page_id", "url"), rules, bare_hosts=False)
    return classified.drop("url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    (docs,) = _read_tables(spark, folder, "documents")
    clusters = cluster_near_duplicates(
        docs, MinHashConfig(shingle_words=3, threshold=0.85)
    )
    # The report is keyed by id, so all rows with a cluster's smallest id count as kept.
    is_kept = F.coalesce(clusters.doc_id == clusters.component_id, clusters.kept).alias(
        "kept"
    )
    return clusters.select("doc_id", "n_shingles", "component_id", is_kept)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words ``SOURCE_MIX`` samples from each document."""
    return DatasetMix(*_read_tables(spark, folder, "documents"), SOURCE_MIX).usage()


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes. Base matches are license family names."""
    scanned = scan_licenses(*_read_tables(spark, folder, "documents"), TEMPLATES)
    family_indices = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(family_indices)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start_word).cast("bigint").alias("first_word"),
        F.array_max(base_matches.start_word).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(scanned.matches).alias("labels"),
        F.zeroifnull(F.array_max("matches.similarity")).alias("score"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a model trained without the labels of the ``held_out`` third."""
    docs, labels = _read_tables(spark, folder, "documents", "labels")
    held_out = _assign_fold(3) == 1
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (scored.score >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [ParquetFolder(spark, folder).read(table) for table in tables]


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a fold by the CRC32 of its id as a string. Null ids go to fold 0."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % n_folds

"""Five-stage pipeline that turns raw documents into mixed training blocks.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but
the last preserve their input columns. Nulls, empty and long texts, duplicate rows and extra columns
are handled by the stage's underlying operator. Empty input produces empty output.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from castlake.llm.decontamination import decontaminate
from castlake.llm.language import filter_by_language, train_language_model
from castlake.llm.minhash import MinHashConfig, drop_near_duplicates
from castlake.llm.mixing import DatasetMix
from castlake.llm.queries import SOURCE_MIX
from castlake.llm.substrings import remove_repeats
from castlake.sources.parquet import ParquetFolder
from castlake.sources.scratch import Scratch
from castlake.sources.warehouse import Warehouse


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled languages, then keep and label documents mostly in one of them.

    Texts with no letters, including null and empty ones, are dropped. A null ``lang`` is filled in.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one document per group: the one with the lowest ID."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    ``n_chars`` is updated for modified texts, and documents left empty are dropped.
    """
    return remove_repeats(docs, window=50, length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return decontaminate(
        docs, ParquetFolder(spark, sf_dir).read("benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign blocks of words to training shard slots according to the source weights."""
    return DatasetMix(docs, SOURCE_MIX).blocks()


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared scratch space.

    Each intermediate output is deleted as soon as the next stage has written its own.
    """
    docs = ParquetFolder(spark, sf_dir).read("documents")
    previous_scratch = nullcontext()
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with previous_scratch:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def build(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Run a resumable version of :func:`run`, saving each stage to a table of the same name.

    A rerun resumes after the last stage completed for the same input directory. The input tables
    must not change between runs.
    """
    spark = warehouse.spark
    lineage = {"input": str(sf_dir)}
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        if warehouse.notes(name) != lineage:
            warehouse.replace(name, stage(spark, docs, sf_dir), lineage)
        docs = warehouse.read(name)
    return docs

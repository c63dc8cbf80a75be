"""Pipeline tests on a synthetic corpus with a test case injected for each stage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from castlake.execution import create_small_df
from castlake.sources.scratch import materialize
from tests.llm import corpus
from tests.support import collect_sorted_rows, stopped_at


def write_tables(spark, folder, doc_rows, benchmark_rows):
    docs_df = corpus.with_conflicting_columns(
        create_small_df(spark, doc_rows, corpus.DOCUMENTS), "score", "n_words"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_small_df(spark, benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(12)
    benchmark_text, passage, unique_text = (
        corpus.random_text(rng, size) for size in (20, 55, 100)
    )
    texts = {doc_id: corpus.random_text(rng, 150) for doc_id in [None, *range(10)]}
    texts |= {
        10: f"{corpus.random_text(rng, 50_000)} {passage}",
        11: f"{corpus.random_text(rng, 100)} {' '.join(passage.split()[:49])}",
        20: None,
        21: "",
        22: "1 2 3 !",
        30: texts[0],
        31: f"{texts[1]} more",
        40: f"{unique_text} {passage}",
        41: passage,
        50: f"{corpus.random_text(rng, 100)} {benchmark_text.upper()}",
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 2 else "xx",
            rng.choice(["a", "b", None]),
            None,
        )
        for doc_id, text in texts.items()
    ]
    docs_df = write_tables(
        spark, tmp_path, [*rows, rows[3]], [(1, benchmark_text), (None, None)]
    )
    input_dtypes = docs_df.dtypes

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [(20, 21, 22), (30, 31), (41,), (50,)], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            texts[40] = f"{unique_text} "
        actual = docs_df.collect()
        # The duplicate row is retained until the deduplication stage.
        assert docs_df.dtypes == input_dtypes and len(actual) == len(texts) + (
            name == "language_id"
        )
        assert {row.doc_id: row.text for row in actual} == texts
        assert {(row.lang, row.score, row.n_words) for row in actual} == {
            ("xx", "theirs", "theirs")
        }

    blocks = mix_stage(spark, docs_df, str(tmp_path)).collect()
    word_count = sum(len(text.split()) for text in texts.values())
    assert abs(sum(len(block.text.split()) for block in blocks) - word_count) <= 2
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(texts)


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture
def calls(spark, tmp_path, monkeypatch):
    """Patch in three stub stages that each drop one of four rows and record their input files."""
    recorded_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            recorded_calls.append(
                (doc_id, [Path(urlparse(file).path) for file in docs_df.inputFiles()])
            )
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    write_tables(
        spark, tmp_path, [(doc_id, "a", "xx", "s", 1) for doc_id in range(4)], []
    )
    return recorded_calls


def test_run_deletes_only_intermediate_outputs(spark, tmp_path, calls):
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (3,)
    ]
    assert [{file.exists() for file in files} for _, files in calls] == [
        {True},
        {False},
        {False},
    ]


def test_interrupted_build_resumes_unless_input_changes(
    spark, tmp_path, warehouse, calls
):
    with stopped_at("without_1"):
        corpus_pipeline.build(warehouse, str(tmp_path))
    assert collect_sorted_rows(
        corpus_pipeline.build(warehouse, str(tmp_path)), "doc_id"
    ) == [(3,)]
    assert [doc_id for doc_id, _ in calls] == [0, 1, 1, 2]

    write_tables(spark, tmp_path / "other", [(9, "a", "xx", "s", 1)], [])
    assert collect_sorted_rows(
        corpus_pipeline.build(warehouse, str(tmp_path / "other")), "doc_id"
    ) == [(9,)]

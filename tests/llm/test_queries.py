"""Validate corpus reports on the sample tables against SQL, brute force or held-out rows."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from castlake.llm import duckdb_sql, queries
from tests.llm import corpus
from tests.support import assert_matches_sql, get_test_data_path


def sample(table_name):
    return pq.read_table(
        f"{get_test_data_path('sf0.01')}/{table_name}.parquet"
    ).to_pylist()


def collect_by_doc_id(query, spark):
    return {
        row.doc_id: row for row in query(spark, get_test_data_path("sf0.01")).collect()
    }


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "repeated_passages",
        "url_verdicts",
        "near_duplicate_documents",
    ],
)
def test_exact_reports_match_reference_sql(spark, name):
    folder = get_test_data_path("sf0.01")
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, folder), sql, folder)


def test_near_duplicates_keep_all_rows_with_min_id_in_cluster(spark, tmp_path):
    docs = {
        "doc_id": [1, 1, 2, None, None],
        "text": ["a b c", "A b c", "a b c", "a b c", "x"],
    }
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    actual = (
        queries.near_duplicate_documents(spark, str(tmp_path))
        .drop("n_shingles")
        .collect()
    )
    expected = {
        (1, 1, True): 2,
        (2, 1, False): 1,
        (None, 1, False): 1,
        (None, None, True): 1,
    }
    assert Counter(map(tuple, actual)) == expected


def test_language_accuracy_on_held_out_documents(spark):
    rows_by_id = collect_by_doc_id(queries.document_languages, spark)
    held_out = [
        doc for doc in sample("documents") if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id in rows_by_id if rows_by_id[doc_id].held_out
    }
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )


def test_toxicity_predictions_on_held_out_documents(spark):
    rows_by_id = collect_by_doc_id(queries.toxicity_scores, spark)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labelled_rows = (
        (label["toxic"], rows_by_id[label["doc_id"]]) for label in sample("labels")
    )
    confusion_matrix = Counter(
        (toxic, row.predicted) for toxic, row in labelled_rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 3 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_nearest_embeddings_recall(spark):
    rows = sample("embeddings")
    ids, matrix = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    ground_truth = set()
    for query_id, vector in zip(ids[ids % 20 == 0], matrix[ids % 20 == 0]):
        ranked_ids = ids[np.argsort(-matrix @ vector)]
        ground_truth.update(
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:20]
        )
    actual = queries.nearest_embeddings(spark, get_test_data_path("sf0.01")).collect()
    assert len(actual) == len(ground_truth)
    assert (
        np.mean([(row.query_id, row.vec_id) in ground_truth for row in actual]) >= 0.9
    )


def test_source_mix_meets_every_target(spark):
    rows_by_id = collect_by_doc_id(queries.source_mix, spark)
    shortfalls = {}
    for doc in sample("documents"):
        row = rows_by_id[doc["doc_id"]]
        assert (
            row.taken <= 3 * row["size"] == 3 * len(corpus.verbatim_words(doc["text"]))
        )
        shortfalls[doc["source"]] = (
            shortfalls.get(doc["source"], row.target) - row.taken
        )
    assert max(map(abs, shortfalls.values())) <= 0.5


def test_license_mentions_match_brute_force(spark):
    family_by_phrase = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    rows_by_id = collect_by_doc_id(queries.license_mentions, spark)
    for doc in sample("documents"):
        words, row = corpus.alphanumeric_words(doc["text"]), rows_by_id[doc["doc_id"]]
        mentions = {
            start: family_by_phrase[" ".join(window)]
            for size in (2, 4)
            for start, window in enumerate(corpus.windows(words, size))
            if " ".join(window) in family_by_phrase
        }
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            *offset_bounds,
            ",".join(sorted({*mentions.values()})),
        )
        assert set(mentions.values()) <= set(row.labels.split(","))
        assert row.score == bool(row.labels)

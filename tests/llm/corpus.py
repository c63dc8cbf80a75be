"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.execution import create_small_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Texts that yield no words under any tokenizer, followed by tokenization edge cases.
BLANK_TEXTS = [None, "", " \t\n"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "a\x00b c\x00",
    "É\u00a0é \u2028 😀 İ K",
    "?! ... 12",
    "w" * 3000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def verbatim_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def caseless_words(text: str | None) -> list[str]:
    return verbatim_words((text or "").translate(_LOWER))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingles(words: Sequence[str], size: int) -> set[tuple[str, ...]]:
    return set(windows(words, min(size, len(words)))) if words else set()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, names operators use internally, and a dotted name."""
    conflicting_names = [
        "row",
        "key",
        "shard",
        "hash",
        "size",
        "match",
        "col",
        "copy",
        "digest",
        "a.b",
    ]
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in {*names, *conflicting_names})
    )


def covered_word_indices(spans: Iterable) -> list[int]:
    """Return the indices of the words covered by the spans."""
    return [index for span in spans for index in range(span.start_word, span.end_word)]

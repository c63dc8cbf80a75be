import random

import pytest

from castlake.llm import licenses
from castlake.llm.license_templates import NOTICES, LicenseTemplate
from castlake.llm.licenses import scan_licenses
from tests.llm import corpus

PHRASES = [
    LicenseTemplate(text, text)
    for text in ("a", "a a", "a B", "a b a", "b a a b", "a b a b a b")
]


@pytest.mark.parametrize("limit", [1000, 8], ids=["one broadcast", "several"])
def test_finds_exact_phrases_at_any_offset(spark, limit, monkeypatch):
    monkeypatch.setattr(licenses, "_BROADCAST_WORDS", limit)
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(["a ", "A-", "b\n", "b_", "é"], k=60)) for _ in range(40)
    ]
    rows = [
        *enumerate(texts + corpus.EDGE_CASE_TEXTS),
        (0, texts[0]),
        (0, "a b"),
        (None, "a"),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, rows), "words", "matches", "label"
    )

    def brute_force(doc_id, text):
        words = corpus.alphanumeric_words(text)
        matches = [
            (start, start + len(phrase), template_index, template.label, 1.0)
            for start in range(len(words))
            for template_index, template in enumerate(PHRASES)
            if words[start : start + len(phrase := template.text.lower().split())]
            == phrase
        ]
        return doc_id, len(words), matches

    actual = [
        (*row[:2], list(map(tuple, row[2])))
        for row in scan_licenses(docs_df, PHRASES).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (brute_force(*row) for row in rows), key=repr
    )


def test_matches_edited_notice_as_one_span_and_ignores_scattered_fragments(spark):
    rng = random.Random(10)
    notice = next(
        template.text for template in NOTICES if template.label == "mit"
    ).split()
    # The notice is corrupted on purpose: three words are added and one is dropped.
    edited_notice = [*notice[:9], "and", "every", "other", *notice[9:19], *notice[20:]]
    fragments = [
        " ".join(notice[start : start + 6]) + " x" * 30
        for start in range(0, len(notice), 6)
    ]
    texts = [
        f"{corpus.random_text(rng, 200_000)} {' '.join(edited_notice)} and more",
        " ".join(fragments),
        " ".join(notice * 2),
    ]
    results = scan_licenses(corpus.make_texts_df(spark, enumerate(texts))).collect()
    edited_matches, fragment_matches, repeated_matches = (
        row.matches for row in sorted(results)
    )
    num_words = len(notice)
    assert [(*match[:2], match.label) for match in edited_matches] == [
        (200_000, 200_002 + num_words, "mit")
    ]
    assert edited_matches[0].similarity == pytest.approx(
        (num_words - 1) / (num_words + 2)
    )
    assert fragment_matches == []
    assert [(match.start_word, match.similarity) for match in repeated_matches] == [
        (0, 1.0),
        (num_words, 1.0),
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(corpus.make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(corpus.make_texts_df(spark, []), [LicenseTemplate("none", "...")])

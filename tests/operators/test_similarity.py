import random
from fractions import Fraction
from itertools import combinations

import pytest

from castlake.execution import create_small_df
from castlake.operators import joins
from castlake.operators.similarity import single_edit_pairs, similar_sets
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similar_sets_matches_brute_force_jaccard(
    spark, threshold, tiny_slices, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 10)
    rng = random.Random(3)
    sets = {key: {0, *rng.sample(range(14), rng.randint(1, 8))} for key in range(120)}
    sets |= {500: set(range(400)), 501: set(range(100, 400)), 502: set(range(400))}
    expected = []
    for (left_key, left), (right_key, right) in combinations(sets.items(), 2):
        similarity = Fraction(len(left & right), len(left | right))
        if min(len(left), len(right)) >= 3 and similarity >= threshold:
            expected.append((left_key, right_key, len(left & right), float(similarity)))

    memberships = [
        (key, element) for key, elements in sets.items() for element in elements
    ]
    df = create_small_df(
        spark, memberships + memberships[:50], "key bigint, element bigint"
    )
    assert collect_sorted_rows(similar_sets(df, threshold, min_size=3)) == sorted(
        expected
    )


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_single_edit_pairs_finds_every_pair_once(spark):
    rng = random.Random(4)
    short_texts = {
        "".join(rng.choices("ab🎬", k=rng.randint(0, 6))) for _ in range(400)
    }
    texts = sorted(short_texts | {"x" * 999, "x" * 1000, "x" * 998 + "y"})
    expected = [(a, b) for a, b in combinations(texts, 2) if is_one_edit_apart(a, b)]
    df = create_small_df(spark, enumerate(reversed(texts)), "key bigint, text string")
    assert (
        collect_sorted_rows(single_edit_pairs(df, "key", "text"), "a.text", "b.text")
        == expected
    )


def test_single_edit_pairs_compares_long_strings_in_full(spark):
    prefix = "é🎬x" * 50_000
    texts = [prefix + "ab", prefix + "ba", prefix + "abc"]
    df = create_small_df(spark, enumerate(texts), "key bigint, text string")
    assert collect_sorted_rows(
        single_edit_pairs(df, "key", "text"), "a.key", "b.key"
    ) == [(0, 2)]

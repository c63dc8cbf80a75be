import pytest

from castlake.execution import create_small_df
from castlake.operators import checks, constraints
from tests.support import collect_sorted_rows


def test_rules_keep_first_rejection_reason_and_allow_null_in_range_check(spark):
    df = create_small_df(
        spark,
        [(1, "ab   ", None), (2, "abc", 9), (3, None, 9), (4, "a", 9), (5, "a", 5)],
        "n int, text string, score int",
    )
    checked_df = constraints.apply_rules(df, constraints.length_rules({"text": 2}))
    checked_df = constraints.apply_rules(
        checked_df,
        constraints.not_null_rules(["text"])
        + constraints.range_rules({"score": (1, 5)}),
    )
    assert collect_sorted_rows(
        constraints.filter_rejected(checked_df), "n", "reason", "field"
    ) == [
        (2, "too_long", "text"),
        (3, "not_null", "text"),
        (4, "check", "score"),
    ]
    valid_df = constraints.truncate_to_limits(
        constraints.accepted(checked_df), {"text": 2}
    )
    assert collect_sorted_rows(valid_df) == [(1, "ab", None), (5, "a", 5)]


def test_foreign_key_requires_parent_to_precede_child(spark):
    child_df = create_small_df(
        spark, [(1, 7), (2, 8), (4, 8), (5, 9), (6, None)], "seq int, parent int"
    )
    parent_df = create_small_df(spark, [(7, None), (8, 3)], "id int, seq int")
    checked_df = constraints.enforce_foreign_key(
        child_df, "parent", parent_df, "id", "seq"
    )
    assert collect_sorted_rows(constraints.accepted(checked_df), "seq") == [
        (1,),
        (4,),
        (6,),
    ]


def test_rejected_row_does_not_reserve_primary_key(spark):
    df = create_small_df(
        spark,
        [
            (1, 7, "check", "x"),
            (2, 7, None, None),
            (3, 7, None, None),
            (4, 8, None, None),
        ],
        "seq int, id int, reason string, field string",
    )
    checked_df = constraints.enforce_primary_key(df, ["id"], "seq", spark.range(8, 10))
    expected = [(1, "check"), (2, None), (3, "duplicate_key"), (4, "duplicate_key")]
    assert collect_sorted_rows(checked_df, "seq", "reason") == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_keys_do_not_depend_on_partitioning(spark, partitions, tiny_slices):
    df = (
        spark.range(200)
        .selectExpr("id", "id * id * id - 1000 AS seq")
        .repartition(partitions)
    )
    keyed_df = constraints.assign_keys(df, "key", "seq", after=2**40)
    assert collect_sorted_rows(keyed_df, "id", "key") == [
        (n, 2**40 + n + 1) for n in range(200)
    ]


def test_quality_checks_report_failure_counts(spark):
    child_df = create_small_df(
        spark, [(key,) for key in (1, 1, 1, 2, 9, 9, None, None)], "key bigint"
    )
    parent_df = spark.range(1, 4)
    assert checks.check_not_null(child_df, ["key"]).count() == 2
    assert collect_sorted_rows(checks.check_unique(child_df, "key")) == [(1, 3), (9, 2)]
    assert collect_sorted_rows(
        checks.check_relationships(child_df, "key", parent_df, "id")
    ) == [(9, 2)]
    assert collect_sorted_rows(checks.check_equal_rowcount(child_df, parent_df)) == [
        (8, 3, 5, "fail")
    ]

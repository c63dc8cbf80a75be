import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from castlake.execution import create_small_df
from castlake.operators import ordering
from castlake.operators.ordering import SlicedWindow, split_into_ranges
from tests.support import collect_sorted_rows


@pytest.fixture
def events(spark):
    """Return events with a hot key, frequent null keys, many rare keys and sparse sort values."""
    rng = random.Random(1)
    sort_values = {
        rng.randrange(-(10 ** rng.randint(1, 18)), 10**18) for _ in range(600)
    }
    marks = [None] * 90 + [1, 2]
    rows = [
        (
            rng.choice(["hot", "hot", None, str(sort_value % 40)]),
            sort_value,
            rng.choice(marks),
        )
        for sort_value in sort_values
    ]
    return create_small_df(
        spark, [*rows, ("hot", None, None)], "key string, n bigint, mark int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window_functions(events, keys, tiny_slices):
    sliced_window = SlicedWindow(events, keys, ["n"])
    assert (
        sliced_window.with_slice(events, "slice").select("slice").distinct().count() > 8
    )
    value_col = F.struct("n")
    native_window = Window.partitionBy(*keys).orderBy("n")
    mark_col = F.col("mark")
    function_pairs = {
        "number": (ordering.row_number(), F.row_number()),
        "ones": (ordering.running_count(mark_col == 1), F.count_if(mark_col == 1)),
        "before": (ordering.previous(value_col), F.lag(value_col)),
        "after": (ordering.following(value_col), F.lead(value_col)),
        "filled": (ordering.fill_forward(mark_col), F.last(mark_col, ignorenulls=True)),
    }
    actual_df = sliced_window.apply(
        events, **{name: fn for name, (fn, _) in function_pairs.items()}
    )
    expected_df = events.withColumns(
        {name: fn.over(native_window) for name, (_, fn) in function_pairs.items()}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(120_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id * id AS n")
    sliced_df = SlicedWindow(df, ["key"], ["n"]).with_slice(df, "slice")
    max_slice_rows = (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 15_000


def test_sliced_window_caps_slice_count_with_many_shuffle_partitions(
    spark, tiny_slices, configure
):
    df = spark.range(100_000).selectExpr("id * id AS n")
    configure({"spark.sql.shuffle.partitions": "8000"})
    window = SlicedWindow(df, [], ["n"])
    configure({"spark.sql.shuffle.partitions": "4"})
    assert (
        window.with_slice(df, "slice").agg(F.max("slice")).first()[0]
        == ordering.MAX_SLICES
    )
    numbered_df = window.apply(df, k=ordering.row_number())
    assert numbered_df.filter("(k - 1) * (k - 1) = n").count() == 100_000


def test_sliced_window_and_range_split_handle_empty_input(spark):
    empty_df = spark.range(0)
    assert (
        SlicedWindow(empty_df, [], ["id"])
        .apply(empty_df, n=ordering.row_number())
        .isEmpty()
    )
    assert [chunk_df.count() for chunk_df in split_into_ranges(empty_df, "id", 3)] == [
        0
    ]


def test_split_into_ranges_preserves_all_rows_in_order(events):
    non_null_df = events.dropna(subset="n")
    chunks = [
        collect_sorted_rows(chunk_df, "n")
        for chunk_df in split_into_ranges(non_null_df, "n", 3)
    ]
    assert [row for chunk in chunks for row in chunk] == collect_sorted_rows(
        non_null_df, "n"
    )
    assert all(150 < len(chunk) < 250 for chunk in chunks)

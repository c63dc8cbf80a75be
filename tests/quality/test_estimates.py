"""Test that approximate counts stay within their error bounds relative to exact counts."""

import pytest
from castlake.quality import profiling, queries
from tests.support import get_test_data_path, duck, collect_sorted_rows


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_test_data_path("sf0.1")


def test_approx_distinct_counts_are_within_error_bounds(spark, folder):
    rows = queries.approx_distinct_profile(spark, folder).collect()
    assert len(rows) == 18
    for table, column, non_null_count, estimate, maybe_unique in rows:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        [(exact_non_null, exact_distinct)] = duck(folder).execute(sql).fetchall()
        assert non_null_count == exact_non_null
        assert (
            abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)
            and estimate <= non_null_count
        )
        assert maybe_unique == (100 * estimate >= 95 * non_null_count - 200)


def test_approx_hot_keys_are_within_error_bounds(spark, folder):
    rows = queries.approx_hot_keys(spark, folder).collect()
    for table, columns in queries.JOIN_COLUMNS.items():
        for column in columns:
            sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
            exact_counts = dict(duck(folder).execute(sql).fetchall())
            non_null_count = sum(exact_counts.values())
            hot_keys = {
                row.key_value: row for row in rows if row[:2] == (table, column)
            }
            assert {
                key for key in exact_counts if exact_counts[key] > non_null_count / 100
            } <= set(hot_keys)
            for key, row in hot_keys.items():
                assert row.filled_rows == non_null_count
                assert (
                    exact_counts[key]
                    >= non_null_count / 200
                    >= abs(row.row_estimate - exact_counts[key])
                )


def test_approx_hot_keys_near_thresholds_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 1000 < 11 THEN -1 WHEN id % 1000 < 15 THEN -2 ELSE id END AS key"
    df = spark.range(0, 500_000, 1, 8).selectExpr(
        key_expr, "CAST(NULL AS BIGINT) AS empty"
    )
    assert collect_sorted_rows(profiling.approx_hot_keys({"t": df}), "key_value") == [
        (-1,)
    ]

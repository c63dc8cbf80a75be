import pytest

from castlake.reports import queries
from tests.support import (
    get_test_data_path,
    duck,
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
)

EXACT_AUDIENCE = """
WITH scores AS (
    SELECT DISTINCT score_id, user_id, category_name, scored_at::DATE AS day
    FROM film_scores JOIN film_category USING (film_id) WHERE user_id IS NOT NULL
)
SELECT category_name, period.day, count(*), count(DISTINCT user_id)
FROM (SELECT DISTINCT category_name, day FROM scores) AS period JOIN scores USING (category_name)
WHERE period.day - scores.day BETWEEN 0 AND 27 GROUP BY ALL
"""


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_approx_audience_is_within_error_bounds(spark, source, odd_folder):
    data_path = odd_folder if source == "odd" else get_test_data_path("sf0.1")
    approx_rows = collect_sorted_rows(queries.approx_audience(spark, data_path))
    exact_rows = sort_rows(duck(data_path).execute(EXACT_AUDIENCE).fetchall())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(0.05 * exact[3], 2)
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_column_lists_and_code_mappings_are_configurable(spark, odd_folder):
    assert queries.select_columns(spark, odd_folder, ["age", "email"]).columns == [
        "age",
        "email",
    ]
    mapped_df = queries.map_codes(spark, odd_folder, {"a": "Lower"}).dropna(
        subset="status_name"
    )
    assert collect_sorted_rows(mapped_df, "status", "status_name") == [("a", "Lower")]


def test_sum_metrics_prunes_unused_columns(spark, odd_folder):
    totals_df = queries.sum_metrics(spark, odd_folder, ["orders"])
    assert totals_df.columns == ["stat_date", "total_orders"]
    assert "ReadSchema: struct<stat_date:date,orders:int>" in get_executed_plan(
        totals_df
    )

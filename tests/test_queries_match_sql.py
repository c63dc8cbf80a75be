"""Check that every query with reference SQL returns the same result as DuckDB."""

import importlib
import importlib.util

import pytest

from castlake.cli import discover_queries
from tests.support import assert_matches_sql, get_test_data_path


def _generate_query_cases():
    for name, query in discover_queries().items():
        sql_module_name = query.__module__.replace(".queries", ".duckdb_sql")
        if importlib.util.find_spec(sql_module_name):
            sql = getattr(
                importlib.import_module(sql_module_name), f"{name.upper()}_SQL", None
            )
            if sql:
                yield pytest.param(query, sql, id=name)


QUERY_CASES = list(_generate_query_cases())


@pytest.mark.parametrize("query, sql", QUERY_CASES)
def test_matches_sql_on_sample_catalogue(spark, query, sql):
    data_dir = get_test_data_path("sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query, sql", QUERY_CASES)
def test_matches_sql_on_edge_cases_non_utc(
    spark, query, sql, odd_folder, tiny_slices, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_sql(query(spark, odd_folder), sql, odd_folder)

"""Test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from castlake.catalogue import SPECS
from castlake.execution import create_small_df
from castlake.sources.warehouse import Warehouse


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def table(spark: SparkSession, name: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame from the rows using the named catalogue table's schema."""
    return create_small_df(spark, rows, SPECS[name].schema.toDDL())


def film(
    film_id, title="A Film", day="2020-01-01", price="9.99", rating="ALL", score="4.0"
):
    """Build a film row with defaults, so tests only need to specify the relevant fields."""
    return (
        film_id,
        title,
        day and date.fromisoformat(day),
        price and Decimal(price),
        rating,
        score and Decimal(score),
    )


def at(month_day_time: str) -> datetime:
    """Parse an ISO timestamp without a year, such as "01-31 12:00", as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{month_day_time}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's result, with a tolerance for doubles."""
    actual = result_df.toArrow()
    expected = duck(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type or left.type.num_fields, f"{left} is not {right}"
    assert actual.num_rows == expected.num_rows

    def get_sort_key(row: dict) -> str:
        return repr(
            [value for name, value in row.items() if name not in double_columns]
        )

    double_columns = {field.name for field in actual.schema if field.type == "double"}
    row_pairs = zip(
        *(sorted(tbl.to_pylist(), key=get_sort_key) for tbl in (actual, expected))
    )
    for left, right in row_pairs:
        for name in double_columns:
            if None not in (left[name], right[name]) and math.isclose(
                left[name], right[name]
            ):
                left[name] = right[name]
        assert left == right, f"{left} is not {right}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@contextmanager
def planned_writes() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(name: str) -> Iterator[None]:
    """Inject and expect a crash between writing the table's files and publishing its version."""
    original_publish = Warehouse._publish

    def publish_or_crash(warehouse, table_name, *args):
        if table_name == name:
            raise SimulatedCrash(f"stopped at {name}")
        original_publish(warehouse, table_name, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "_publish", publish_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped at {name}"
        ):
            yield

"""Declarative data tests and the data quality report."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.catalogue import ACTORS, FILM_ACTORS, FILMS
from castlake.execution import run_concurrently, create_small_df
from castlake.operators import checks

log = logging.getLogger(__name__)

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row where the column is null."""

    table: str
    column: str
    name: ClassVar[str] = "not_null"

    def failures(self, read: Reader) -> int:
        return (
            read(self.table).select(self.column).filter(F.isnull(self.column)).count()
        )


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated non-null value."""

    table: str
    column: str
    name: ClassVar[str] = "unique"

    def failures(self, read: Reader) -> int:
        return checks.check_unique(read(self.table), self.column).count()


@dataclass(frozen=True)
class Relationships:
    """Counts one failure per row whose non-null foreign key is missing from the parent table."""

    table: str
    column: str
    parent: str
    parent_column: str
    name: ClassVar[str] = "relationships"

    def failures(self, read: Reader) -> int:
        missing_keys = checks.check_relationships(
            read(self.table), self.column, read(self.parent), self.parent_column
        )
        return missing_keys.agg(F.sum("failures")).first()[0] or 0


@dataclass(frozen=True)
class EqualRowcount:
    """Reports the absolute difference between two tables' row counts as the failure count."""

    table: str
    other: str
    column: ClassVar[str] = "*"
    name: ClassVar[str] = "equal_rowcount"

    def failures(self, read: Reader) -> int:
        return (
            checks.check_equal_rowcount(read(self.other), read(self.table))
            .first()
            .failures
        )


DataTest = NotNull | Unique | Relationships | EqualRowcount

# Two of the mart's tests cover columns that exist only in the extended mart. On the base mart they
# are reported as errors.
CATALOGUE_TESTS: tuple[DataTest, ...] = (
    Unique("films", "film_id"),
    *(NotNull("films", column) for column in FILMS.columns),
    Unique("actors", "actor_id"),
    *(NotNull("actors", column) for column in ACTORS.columns),
    *(NotNull("film_actors", column) for column in FILM_ACTORS.columns),
    Relationships("film_actors", "film_id", "films", "film_id"),
    Relationships("film_actors", "actor_id", "actors", "actor_id"),
    EqualRowcount("films_view", "films"),
    EqualRowcount("actors_view", "actors"),
    EqualRowcount("film_actors_view", "film_actors"),
    Unique("film_ratings", "film_id"),
    *(NotNull("film_ratings", column) for column in FILMS.columns),
    NotNull("film_ratings", "actor_count"),
    NotNull("film_ratings", "average_rating"),
)


def quality_report(
    spark: SparkSession, read: Reader, tests: Sequence[DataTest] = CATALOGUE_TESTS
) -> DataFrame:
    """Run the tests on the tables that ``read`` resolves and return failure counts and statuses.

    A test that cannot run, e.g. due to a missing column or corrupt file, gets the status ``error``
    and does not block the others. All not-null tests on a table share one scan.
    """
    groups: dict[object, list[DataTest]] = defaultdict(list)
    for test in tests:
        groups[test.table if isinstance(test, NotNull) else test].append(test)
    failures: dict[DataTest, int] = {}
    for counts in run_concurrently(
        spark, lambda group: _run_test_group(group, read), groups.values()
    ):
        failures.update(counts)
    report = create_small_df(
        spark,
        [(test.table, test.column, test.name, failures.get(test)) for test in tests],
        "table_name string, column_name string, check_name string, failures bigint",
    )
    return report.withColumn("status", checks.status_from_failures(F.col("failures")))


def _run_test_group(group: Sequence[DataTest], read: Reader) -> dict[DataTest, int]:
    """Return the failure count of each test in the group, omitting tests that cannot run."""
    try:
        return (
            _count_nulls(group, read)
            if len(group) > 1
            else {group[0]: group[0].failures(read)}
        )
    except Exception as error:
        if len(group) == 1:
            log.warning("%s could not be run: %s", group[0], error)
            return {}
        return {
            test: count
            for t in group
            for test, count in _run_test_group([t], read).items()
        }


def _count_nulls(tests: Sequence[DataTest], read: Reader) -> dict[DataTest, int]:
    df = read(tests[0].table)
    runnable = [test for test in tests if test.column in df.columns]
    for test in tests:
        if test not in runnable:
            log.warning("%s could not be run: there is no such column", test)
    counts = df.agg(*(F.count_if(F.isnull(test.column)) for test in runnable)).first()
    return dict(zip(runnable, counts))

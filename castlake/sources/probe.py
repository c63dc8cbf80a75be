"""Preflight checks that source tables are readable."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from castlake.execution import run_concurrently, create_small_df
from castlake.sources import Source


class UnreadableTableError(RuntimeError):
    """Raised when a job cannot start because a required table is unreadable."""


class _ProbeResult(NamedTuple):
    table_name: str
    readable: bool
    has_rows: bool | None
    error_text: str | None


def probe_tables(source: Source, tables: Iterable[str]) -> DataFrame:
    """Try to read one row per table, reporting errors without raising. Empty tables pass."""
    schema = "table_name string, readable boolean, has_rows boolean, error_text string"
    return create_small_df(source.spark, _probe_all(source, tables), schema)


def require_readable(source: Source, tables: Iterable[str]) -> None:
    """Raise ``UnreadableTableError`` listing all unreadable tables, if there are any."""
    failures = [
        f"{result.table_name} ({result.error_text})"
        for result in _probe_all(source, tables)
        if not result.readable
    ]
    if failures:
        raise UnreadableTableError(f"cannot read {'; '.join(failures)}")


def _probe_all(source: Source, tables: Iterable[str]) -> list[_ProbeResult]:
    def probe_table(table: str) -> _ProbeResult:
        try:
            return _ProbeResult(table, True, not source.read(table).isEmpty(), None)
        except Exception as error:
            first_line = str(error).partition("\n")[0]
            return _ProbeResult(
                table, False, None, f"{type(error).__name__}: {first_line}"
            )

    return run_concurrently(source.spark, probe_table, tables)

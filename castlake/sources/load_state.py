"""Track whether a warehouse is fully loaded and which tables have unfinished rewrites.

Writes are atomic only per table, so a job that rewrites several tables marks them as pending before
its first write and clears them after its last. If interrupted, they stay pending until it is rerun.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql.types import StructType

from castlake.sources.warehouse import Warehouse

# An empty table whose metadata stores the load state and is updated atomically.
_STATE = "_load_state"


class UnfinishedLoadError(RuntimeError):
    """Raised when a table rewrite is in progress, or was interrupted and must be rerun."""


def is_initialized(warehouse: Warehouse) -> bool:
    """Return whether the warehouse is fully loaded, falling back to the legacy marker file."""
    return warehouse.notes(_STATE).get("initialized", warehouse.has_mark("initialized"))


def loaded_tables(warehouse: Warehouse) -> set[str]:
    """Return the tables whose most recent load completed."""
    return _get_state_tables(warehouse, "loaded")


def require_no_unfinished_load(warehouse: Warehouse, tables: Collection[str]) -> None:
    """Raise if any of ``tables`` has an unfinished rewrite, which would overwrite new rows."""
    if pending := _get_state_tables(warehouse, "unsettled").intersection(tables):
        raise UnfinishedLoadError(
            f"finish the job that rewrites {sorted(pending)} first"
        )


@contextmanager
def rewriting(warehouse: Warehouse, tables: Collection[str]) -> Iterator[None]:
    """Mark ``tables`` as pending until the block succeeds, preserving the initialized flag."""
    others = _get_state_tables(warehouse, "unsettled").difference(tables)
    _update_load_state(warehouse, unsettled=[*others, *tables])
    yield
    _update_load_state(warehouse, unsettled=[*others])


@contextmanager
def loading(
    warehouse: Warehouse, tables: Collection[str], whole: bool = True
) -> Iterator[None]:
    """Track a full load of ``tables``, marking the warehouse as uninitialized while it runs.

    On success, the warehouse is marked as initialized if it was before or if ``whole`` is true.
    """
    whole = whole or is_initialized(warehouse)
    loaded = loaded_tables(warehouse).difference(tables)
    others = _get_state_tables(warehouse, "unsettled").difference(tables)
    _update_load_state(
        warehouse, initialized=False, loaded=[*loaded], unsettled=[*others, *tables]
    )
    yield
    _update_load_state(
        warehouse, initialized=whole, loaded=[*loaded, *tables], unsettled=[*others]
    )


def _get_state_tables(warehouse: Warehouse, state_key: str) -> set[str]:
    return set(warehouse.notes(_STATE).get(state_key, ()))


def _update_load_state(warehouse: Warehouse, **updates) -> None:
    warehouse.create(_STATE, StructType(), {**warehouse.notes(_STATE), **updates})

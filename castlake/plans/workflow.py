"""The whole way from the source database to the mart."""

from collections.abc import Sequence

from castlake.plans.mart import DEFAULT_TITLE
from castlake.plans.views import Models
from castlake.replication.full_copy import load_once
from castlake.sources import ListedSource
from castlake.sources.warehouse import Warehouse


def load_and_transform(
    source: ListedSource,
    warehouse: Warehouse,
    title: str = DEFAULT_TITLE,
    tables: Sequence[str] | None = None,
) -> Models:
    """Copy the source unless that was done before, then publish the models.

    A failed copy raises before any model is built. Both steps can be repeated, so a run that
    stopped anywhere is mended by running again.
    """
    load_once(source, warehouse, tables)
    return Models(warehouse, title).publish()

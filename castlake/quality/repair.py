"""Enforce table constraints on data that has already been loaded."""

from pyspark.sql import DataFrame

from castlake.operators import constraints
from castlake.schema import TableSpec
from castlake.sources.scratch import materialized
from castlake.sources.warehouse import Warehouse


def quarantine_table_name(table: str) -> str:
    """Return the name of the table storing ``table``'s rejected rows with reason and field."""
    return f"{table}_quarantine"


def enforce_constraints(
    df: DataFrame, spec: TableSpec, warehouse: Warehouse, order_col: str = "row_no"
) -> None:
    """Split an unconstrained table into one that satisfies ``spec`` and a quarantine table.

    Length, null and range checks run first. Passing rows are then deduplicated by primary key,
    keeping the earliest written, so an invalid row cannot displace a later valid one.
    """
    checked = constraints.apply_rules(df, constraints.row_rules(spec))
    checked = constraints.enforce_primary_key(checked, spec.primary_key, order_col)
    with materialized(checked) as results:
        warehouse.replace(
            quarantine_table_name(spec.name), constraints.filter_rejected(results)
        )
        valid_df = constraints.accepted(results)
        warehouse.replace(
            spec.name, constraints.truncate_to_limits(valid_df, spec.max_length)
        )

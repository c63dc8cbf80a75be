"""Table specifications: column types and the constraints that Parquet cannot enforce."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import DataType, StructField, StructType


class ForeignKey(NamedTuple):
    """A non-null value of ``column`` must exist in ``parent_column`` of table ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    Attributes:
        serial: The auto-increment column, if any.
        max_length: The maximum length of each string column, in code points.
        ranges: Inclusive bounds of numeric columns. Nulls always pass the range check.
    """

    name: str
    types: Mapping[str, DataType]
    primary_key: tuple[str, ...] = ()
    serial: str | None = None
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def mandatory(self) -> list[str]:
        """The non-nullable columns, in schema order."""
        return [name for name in self.types if name in self.primary_key + self.not_null]

    @property
    def supplied(self) -> list[str]:
        """The columns supplied by the writer: all except the auto-increment column."""
        return [name for name in self.types if name != self.serial]

    def definitions(self, sql_types: Mapping[str, str]) -> list[str]:
        """Build ``CREATE TABLE`` column and key definitions from each column's SQL type."""
        clauses = [
            f"{name} {sql_types[name]}{' NOT NULL' if name in self.mandatory else ''}"
            for name in self.types
        ]
        if self.primary_key:
            clauses.append(f"PRIMARY KEY ({', '.join(self.primary_key)})")
        return clauses + [
            f"FOREIGN KEY ({key.column}) REFERENCES {key.parent} ({key.parent_column})"
            for key in self.foreign_keys
        ]


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels, with parent tables before their children."""
    levels: list[list[TableSpec]] = []
    resolved: set[str] = set()
    pending = list(specs)
    while pending:
        level = [
            spec
            for spec in pending
            if {key.parent for key in spec.foreign_keys} <= resolved
        ]
        if not level:
            raise ValueError(
                f"missing or circular parents: {[spec.name for spec in pending]}"
            )
        levels.append(level)
        resolved.update(spec.name for spec in level)
        pending = [spec for spec in pending if spec.name not in resolved]
    return levels

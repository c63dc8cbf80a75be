"""Request validation that needs no table lookups. All checks run in one pass, without a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from castlake.catalogue import ACTORS, FILM_ACTORS, FILMS
from castlake.functions import strict_json
from castlake.operators import constraints
from castlake.operators.constraints import Rule
from castlake.schema import TableSpec

Entities = Mapping[str, TableSpec]

# Target table for each entity. A payload must have a key for every column except the generated
# one. Columns that share a name have the same type across these tables.
ENTITIES: Entities = {"film": FILMS, "actor": ACTORS, "link": FILM_ACTORS}


def get_required_tables(entities: Iterable[str]) -> list[str]:
    """Return the entities' target tables and the parent tables they reference."""
    specs = [ENTITIES[entity] for entity in entities]
    parent_tables = {key.parent for spec in specs for key in spec.foreign_keys}
    return sorted({spec.name for spec in specs} | parent_tables)


def is_entity(*names: str) -> Column:
    return F.col("entity").isin(*names)


def parse_records(requests: DataFrame, entities: Entities = ENTITIES) -> DataFrame:
    """Validate request structure only, adding ``reason``, ``field`` and ``null_fields``.

    The reasons are ``unknown_entity``, ``malformed_json``, ``empty_payload`` and
    ``missing_field``. A key with a null value is not missing; ``null_fields`` counts such keys.
    """
    null_counts = [
        F.when(
            is_entity(entity), sum(F.isnull(key).cast("int") for key in spec.supplied)
        )
        for entity, spec in entities.items()
    ]
    null_fields = F.when(F.isnull("reason"), F.coalesce(*null_counts)).alias(
        "null_fields"
    )
    return _validate_structure(requests, entities).select(
        *requests.columns, *constraints.REJECTION_COLUMNS, null_fields
    )


def validate_records(requests: DataFrame, entities: Entities = ENTITIES) -> DataFrame:
    """Validate request structure, then cast the values and check the target table's constraints.

    Adds ``reason``, ``field`` and a column for each payload key of any entity, populated only for
    that entity's valid requests. The reasons from :func:`parse_records` take precedence, followed
    by ``invalid_date``, ``invalid_number``, ``too_long``, ``not_null`` and ``check``.
    """
    field_types = _get_field_types(entities)
    typed, cast_rules = constraints.conform_types(
        _validate_structure(requests, entities), field_types
    )

    rules = []
    exprs_by_key = {key: [] for key in field_types}
    for entity, spec in entities.items():
        matches_entity = is_entity(entity)
        # Requests must supply a date even when the target column is nullable.
        date_rules = [
            Rule("invalid_date", key, F.isnull(key))
            for key in spec.supplied
            if field_types[key] == DateType()
        ]
        rules += [
            rule._replace(broken=matches_entity & rule.broken)
            for rule in date_rules + cast_rules + constraints.row_rules(spec)
            if rule.field in spec.supplied
        ]
        is_valid = matches_entity & F.isnull("reason")
        for key in spec.supplied:
            max_length = spec.max_length.get(key)
            exprs_by_key[key].append(
                F.when(
                    is_valid,
                    F.substring(key, 1, max_length) if max_length else F.col(key),
                )
            )

    value_columns = [
        F.coalesce(*exprs).alias(key) for key, exprs in exprs_by_key.items()
    ]
    validated = constraints.apply_rules(typed, rules)
    return validated.select(
        *requests.columns, *constraints.REJECTION_COLUMNS, *value_columns
    )


def _validate_structure(requests: DataFrame, entities: Entities) -> DataFrame:
    rules = [
        Rule("unknown_entity", None, ~is_entity(*entities) | F.isnull("entity")),
        Rule("malformed_json", None, ~F.col("is_object")),
        Rule("empty_payload", None, strict_json.is_empty_object(F.col("payload"))),
    ]
    for entity, spec in entities.items():
        matches_entity = is_entity(entity)
        rules += [
            Rule("missing_field", key, matches_entity & F.isnull(f"has.{key}"))
            for key in spec.supplied
        ]
    parsed = strict_json.with_json_fields(
        requests, "payload", list(_get_field_types(entities))
    )
    return constraints.apply_rules(parsed, rules)


def _get_field_types(entities: Entities) -> dict[str, DataType]:
    return {key: spec.types[key] for spec in entities.values() for key in spec.supplied}

"""Compare the strict JSON parser with Python's ``json`` module. Malformed bodies are synthetic."""

import json
import random

from castlake.execution import create_small_df
from castlake.functions.strict_json import explode_json_keys, with_json_fields
from tests.support import collect_sorted_rows

VALID_BODIES = [
    "{}",
    ' \t\r\n{"a": 1} \n',
    '{"a": -0.10e+2, "b": "x|y\\"z\\\\"}',
    '{"a": null, "a": "last", "b": true}',
    '{"b": [1, {"a": "|"}, false], "c": {"end": "."}}',
    '{"\\u0061": "\\ud83c\\udfac \\n", "": 12345678901234567890.123456789012345678901}',
    '{"a": "null", "b": "", "A": 2, "corrupt": 1, "items": []}',
]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    '"text"',
    "[{}]",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 1}{"a": 1}',
    '{"a": 1}, {"end": "."}',
    '{"a": 1}, {"end": "."}]} junk',
    '{"a": 1}], "items": [{"a": 1}',
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"c": {1: 2}}',
    "{true: 2}",
    '{"a": "x\\1}',
    '{"c": "raw\nbreak"}',
    '{"c": "\\q"}',
    '{"a": 1 /* note */}',
    '\ufeff{"a": 1}',
]


class RawNumber(str):
    """A JSON number preserved as its source text."""


def parse_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            body,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def mutated_bodies(count):
    rng = random.Random(5)
    for _ in range(count):
        characters = list(rng.choice(VALID_BODIES[:5]))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(characters) + 1)
            inserted = rng.choice([*'{}[]",:\\|-.e01 \n', "", "null", '"a":'])
            characters[position : position + rng.randint(0, 1)] = inserted
        yield "".join(characters)


def make_bodies_df(spark, bodies):
    return create_small_df(spark, enumerate(bodies), "n int, body string").repartition(
        2
    )


def test_accepts_only_strict_json_objects(spark):
    assert not any(parse_with_python(body) is not None for body in MALFORMED_BODIES)
    bodies = [*VALID_BODIES, *MALFORMED_BODIES, *mutated_bodies(5000)]
    parsed_df = with_json_fields(make_bodies_df(spark, bodies), "body", ["a", "b"])
    for row in parsed_df.collect():
        expected = parse_with_python(row.body)
        assert row.is_object == (expected is not None), row.body
        for key in ("a", "b") if row.is_object else ():
            assert (row.has[key] is not None) == (key in expected), row.body
            if isinstance(expected.get(key), str | None):
                assert row[key] == expected.get(key), row.body


def test_non_string_values_are_returned_as_json_text(spark):
    values = ["1.10", "1E+2", "true", '[1.50,"a|b",null]', '{"k|":{"n":"\\"|"}}']
    bodies_df = make_bodies_df(spark, [f'{{"a": {value}}}' for value in values])
    assert collect_sorted_rows(
        with_json_fields(bodies_df, "body", ["a"]), "n", "a"
    ) == list(enumerate(values))


def test_long_strings_are_not_truncated(spark):
    text = '"\\é' * 300_000
    bodies_df = make_bodies_df(
        spark, [json.dumps({"a": text}), '{"a": "' + '\\"' * 300_000]
    )
    parsed_df = with_json_fields(bodies_df, "body", ["a"])
    assert collect_sorted_rows(parsed_df, "n", "is_object", "a") == [
        (0, True, text),
        (1, False, None),
    ]


def test_lists_each_key_once_with_the_type_of_its_last_value(spark):
    type_names = {
        RawNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    bodies = [*VALID_BODIES, *MALFORMED_BODIES, *mutated_bodies(2000)]
    expected = [
        (n, key, type_names.get(type(value), "null"))
        for n, body in enumerate(bodies)
        for key, value in (parse_with_python(body) or {}).items()
    ]
    keys_df = explode_json_keys(make_bodies_df(spark, bodies), "body")
    assert collect_sorted_rows(keys_df, "n", "key_name", "json_type") == sorted(
        expected
    )

"""Request validation tests. Each case is one variation on a valid request; invalid ones are synthetic."""

import json
import re
from decimal import Decimal

import pytest

from castlake.execution import create_small_df
from castlake.ingest.screening import validate_records
from castlake.sources.parquet import read_table
from tests.odd_catalogue import make_film_payload, make_link_payload

REJECTED_CASES = [
    ("credit", make_film_payload(), "unknown_entity", None),
    (None, make_film_payload(), "unknown_entity", None),
    ("film", make_film_payload()[:-1], "malformed_json", None),
    ("film", make_film_payload() + " x", "malformed_json", None),
    ("actor", "{}", "empty_payload", None),
    (
        "film",
        '{"title": "x", "release_date": "soon", "user_rating": 1}',
        "missing_field",
        "price",
    ),
    (
        "actor",
        '{"Actor_name": "x", "in": {"actor_name": "x"}}',
        "missing_field",
        "actor_name",
    ),
    (
        "film",
        make_film_payload(release_date=None, price="x"),
        "invalid_date",
        "release_date",
    ),
    ("film", make_film_payload(release_date=20200105), "invalid_date", "release_date"),
    ("film", make_film_payload(price=True, title="x" * 256), "invalid_number", "price"),
    ("film", make_film_payload(user_rating=9.95), "invalid_number", "user_rating"),
    ("film", make_film_payload(title=None, rating="x" * 11), "too_long", "rating"),
    ("film", make_film_payload(title=" " + "x" * 255), "too_long", "title"),
    ("film", make_film_payload(title=None, user_rating=0), "not_null", "title"),
    ("film", make_film_payload(user_rating=0.94), "check", "user_rating"),
    ("film", make_film_payload(user_rating="5.05"), "check", "user_rating"),
    ("actor", '{"actor_name": "x", "actor_name": null}', "not_null", "actor_name"),
    ("link", make_link_payload(None, [1]), "invalid_number", "actor_id"),
    ("link", make_link_payload(2**63, 1), "invalid_number", "film_id"),
    ("link", make_link_payload(1, None), "not_null", "actor_id"),
]

ACCEPTED_CASES = [
    ("film", make_film_payload(user_rating=0.95), "user_rating", Decimal("1.0")),
    ("film", make_film_payload(user_rating="5.04"), "user_rating", Decimal("5.0")),
    (
        "film",
        make_film_payload().replace("4}", "4.44999999999999999999}"),
        "user_rating",
        Decimal("4.4"),
    ),
    ("film", make_film_payload(price=-3.505), "price", Decimal("-3.51")),
    (
        "film",
        make_film_payload(price=None, rating=None, user_rating=None),
        "price",
        None,
    ),
    ("film", make_film_payload(title=""), "title", ""),
    ("film", make_film_payload(title="🎬" * 254 + "   "), "title", "🎬" * 254 + " "),
    ("film", make_film_payload(title=False), "title", "false"),
    ("film", make_film_payload(film_id=7, actor_id="junk"), "film_id", None),
    (
        "actor",
        json.dumps({"actor_name": " null ", "price": "junk"}),
        "actor_name",
        " null ",
    ),
    ("link", make_link_payload("-007", 1), "film_id", -7),
]


@pytest.fixture(scope="module")
def validated(spark):
    requests = [case[:2] for case in REJECTED_CASES + ACCEPTED_CASES]
    validated_df = validate_records(
        create_small_df(spark, requests, "entity string, payload string")
    )
    return {(row.entity, row.payload): row for row in validated_df.collect()}


@pytest.mark.parametrize(
    "entity, payload, reason, field", REJECTED_CASES, ids=range(len(REJECTED_CASES))
)
def test_rejects_invalid_requests(validated, entity, payload, reason, field):
    row = validated[entity, payload]
    assert (row.reason, row.field) == (reason, field)
    assert (row.title, row.price, row.film_id) == (None, None, None)


@pytest.mark.parametrize(
    "entity, payload, column, value", ACCEPTED_CASES, ids=range(len(ACCEPTED_CASES))
)
def test_accepts_valid_requests(validated, entity, payload, column, value):
    row = validated[entity, payload]
    assert (row.reason, row[column]) == (None, value)


def test_plan_parses_json_once_without_shuffle_and_fits_jit_limit(spark, odd_folder):
    requests = read_table(spark, odd_folder, "api_requests")
    execution = validate_records(requests)._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    generated_code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000

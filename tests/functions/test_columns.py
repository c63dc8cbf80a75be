from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlake.catalogue import DATE, KEY, PRICE
from castlake.execution import create_small_df
from castlake.functions import copy_text, labels, times
from castlake.functions.numbers import floor_to_multiple
from castlake.functions.parsing import parse_as
from castlake.functions.sql_text import quote_literal
from castlake.functions.text import clean_name
from tests.support import at


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    input_df = create_small_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(input_df.select("value", column_fn(F.col("value"))).collect())


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            DATE,
            {"2020-02-29": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2020",
                "2020-1-5",
                "20200105",
                "2020-02-30",
                "0000-01-01",
                "2020-01-05\n",
                "",
            ],
        ),
        (
            KEY,
            {"007": 7, "-0": 0, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1e2", "+1", " 1", "٣", ""],
        ),
        (
            PRICE,
            {
                "1.005": Decimal("1.01"),
                "-3.505": Decimal("-3.51"),
                "1.25e1": Decimal("12.50"),
                "999.99499999999999999999999999999999999999999": Decimal("999.99"),
                "1e-999999999": Decimal("0.00"),
                "0e50": Decimal("0.00"),
            },
            [
                "999.995",
                "1e999999999",
                "1e99999999999",
                "NaN",
                "12,50",
                "01",
                ".5",
                "1.",
                "1d",
                "",
            ],
        ),
    ],
)
def test_strict_conversions(spark, kind, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert evaluate(spark, lambda text: parse_as(text, kind), expected) == expected


def test_copy_text_round_trip(spark):
    texts = [
        None,
        *("".join(parts) for parts in product(["", *"\\\t\n\rNtn é"], repeat=3)),
    ]
    line = copy_text.encode_line(StructType.fromDDL("value string"))
    encoded = evaluate(spark, lambda _: line, texts)
    assert not any(
        character in line for line in encoded.values() for character in "\t\n\r"
    )
    decoded = evaluate(spark, copy_text.decode_line, encoded.values())
    assert all(decoded[encoded[text]] == [text] for text in texts)


def test_rating_category_boundaries(spark):
    categories = {
        "4.5": "Excellent",
        "4.4": "Good",
        "4.0": "Good",
        "3.0": "Average",
        "2.9": "Poor",
    }
    expected = {
        None: "Poor",
        **{Decimal(score): category for score, category in categories.items()},
    }
    actual = evaluate(
        spark, lambda _: labels.rating_category("value"), expected, "decimal(2,1)"
    )
    assert actual == expected


def test_map_codes_requires_exact_match(spark):
    expected = {"x": "Known", "X": None, "x ": None, "": None, None: None}
    actual = evaluate(
        spark, lambda code: labels.map_codes(code, {"x": "Known"}), expected
    )
    assert actual == expected


def test_clean_name_normalizes_only_case_and_ascii_spaces(spark):
    expected = {
        "  ÉVA   Lund ": "éva lund",
        "a\t\tb\u00a0": "a\t\tb\u00a0",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, clean_name, expected) == expected


def test_floor_to_multiple_rounds_negative_numbers_down(spark):
    expected = {-101: -200, -100: -100, -1: -100, 99: 0, 2**62 + 1: 2**62 - 4}
    assert (
        evaluate(spark, lambda value: floor_to_multiple(value, 100), expected, "bigint")
        == expected
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    ts = at("03-09 02:30:00.000007")
    assert evaluate(spark, times.hour_start, [ts], "timestamp_ntz") == {
        ts: at("03-09 02:00")
    }
    assert evaluate(spark, times.epoch_micros, [ts], "timestamp_ntz") == {
        ts: 1741487400000007
    }


def test_quote_literal_preserves_special_characters(spark):
    text = "it's \\' ${spark.app.name} {x} %_ \n"
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text

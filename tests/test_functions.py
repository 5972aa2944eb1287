import datetime
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from starloom.functions import calendar, cleaning, day_sets, money
from tests.support import day, rows_of


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_evaluates_to(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type), strict=True))
        == expected
    )


def python_hex_bucket(text: str, modulus: int = 10) -> int | None:
    try:
        return int(text, 16) % modulus
    except ValueError:
        return None


def test_hex_bucket_examples(spark):
    valid = {"0": 0, "a": 0, "b": 1, "FF": 5, " 1f\t": 1, "\u00a01f\n": 1, "f" * 64: 5}
    alternate_formats = {"0x1F": 1, "0X_1f": 1, "-1": 9, "-a": 0, "+b": 1, "1_0": 6}
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "xyz",
        "0x",
        "1__0",
        "_1",
        "1_",
        "1 0",
        "--1",
        "g" * 64,
        "１",
    ]
    assert_evaluates_to(
        spark, cleaning.hex_bucket, valid | alternate_formats | dict.fromkeys(invalid)
    )


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789abcdefABCDEFx_-+ ", max_size=14), min_size=100, max_size=200
    )
)
def test_hex_bucket_matches_python_reference(spark, texts):
    assert evaluate(spark, cleaning.hex_bucket, texts) == list(
        map(python_hex_bucket, texts)
    )


@pytest.mark.parametrize("modulus", [10, 32749])
def test_hex_bucket_handles_long_hex_strings(spark, modulus):
    rng = random.Random(1)
    lengths = [11, 12, 13, 63, 65, 768] + [64] * 50
    texts = [
        "".join(rng.choices("0123456789abcdefABCDEF", k=length)) for length in lengths
    ]
    texts += ["f" * 64, "_".join("7" * 20_000)]
    actual = evaluate(spark, lambda text: cleaning.hex_bucket(text, modulus), texts)
    assert actual == [python_hex_bucket(text, modulus) for text in texts]


def test_lenient_int_truncates_and_nulls_invalid_values(spark):
    invalid = dict.fromkeys([None, "NaN", "Infinity", "x", "3e9", "1e300"])
    assert_evaluates_to(
        spark,
        cleaning.lenient_int,
        {"1.0": 1, "24.9": 24, "-0.5": 0, "1e2": 100} | invalid,
    )


def test_normalize_token(spark):
    missing = dict.fromkeys([None, "", " \t", "nan", " NaN "])
    assert_evaluates_to(
        spark,
        cleaning.normalize_token,
        {"\t a b\u2003": "a b", "nana": "nana"} | missing,
    )


def test_age_range_boundaries(spark):
    bounds = {"0-17": (0, 17), "18-24": (18, 24), "25-34": (25, 34), "35-44": (35, 44)}
    bounds |= {
        "45-54": (45, 54),
        "55-64": (55, 64),
        "65+": (65, 120),
        "UNKNOWN": (None, -1, 121),
    }
    expected = {age: name for name, ages in bounds.items() for age in ages}
    assert_evaluates_to(spark, cleaning.age_range, expected, "int")


def test_calendar_parts_follow_iso(spark):
    days = [day("2018-12-24") + datetime.timedelta(days=n) for n in range(750)]
    seasons = ["Winter", "Spring", "Summer", "Autumn"]

    def extract_parts(date):
        return struct(*(part(date) for part in calendar.CALENDAR_PARTS.values()))

    assert [tuple(row) for row in evaluate(spark, extract_parts, days, "date")] == [
        (d.isoweekday(), d.isocalendar().week, d.month, seasons[d.month % 12 // 3])
        for d in days
    ]
    assert [calendar.iso_weeks_in_year(year)[-1] for year in (2019, 2020, 2021)] == [
        52,
        53,
        53,
    ]


def test_quotients_round_half_up_exactly_once(spark):
    pairs = [
        ("499.99", 100_000),
        ("500.00", 100_000),
        ("1.00", 3),
        ("2.00", 3),
        ("0.00", 5),
    ]
    pairs += [("49999999999999.99", 10**16), ("1.00", 0)]
    df = spark.createDataFrame(
        [(Decimal(a), n) for a, n in pairs], "a decimal(20,2), n bigint"
    )
    expected = [
        Decimal(math.floor(Fraction(a) / n * 100 + Fraction(1, 2))) / 100 if n else None
        for a, n in pairs
    ]
    assert [
        row[0] for row in df.select(money.rounded_quotient("a", "n")).collect()
    ] == expected


def test_percent_does_not_overflow_on_max_amounts(spark):
    max_amount = Decimal("999999999999999999.99")
    df = spark.createDataFrame(
        [(max_amount, max_amount)], "part decimal(20,2), whole decimal(20,2)"
    )
    assert rows_of(df.select(money.percent("part", "whole"))) == [(100,)]


def test_day_bitmaps_count_days_and_gaps_across_word_boundaries(spark):
    offsets = {
        "one": [5, 5],
        "adjacent": [63, 64],
        "ends": [0, 365],
        "mixed": [0, 63, 127, 128, 300],
    }
    start = day("2020-01-01")
    rows = [
        (name, start + datetime.timedelta(days=n))
        for name in offsets
        for n in offsets[name]
    ]
    days_df = spark.createDataFrame(rows, "name string, date date")
    bitmaps_df = days_df.groupBy("name").agg(
        *day_sets.collect_day_bitmap(col("date"), 2020)
    )
    assert sorted(
        rows_of(
            bitmaps_df.select("name", day_sets.count_days(), day_sets.longest_gap())
        )
    ) == [
        ("adjacent", 2, 1),
        ("ends", 2, 365),
        ("mixed", 5, 172),
        ("one", 1, None),
    ]

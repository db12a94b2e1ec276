"""Tests for parsing, hour differences and rounding against exact arithmetic in Python."""

from __future__ import annotations

import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayflow.functions import numbers, times
from tests.support import make_df

NUMERIC_PATTERN = r"[+-]?[0-9]{0,20}\.?[0459]{0,3}([eE][+-]?[0-9]{1,2})?"

# Each Hypothesis example triggers a Spark job, so test a batch of values per example.
property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=40, max_size=60)


def evaluate(spark, function, rows, schema):
    input_df = make_df(spark, rows, schema)
    return [
        value
        for (value,) in input_df.select(
            function(*map(F.col, input_df.columns))
        ).collect()
    ]


def evaluate_texts(spark, function, texts):
    return dict(zip(texts, evaluate(spark, function, zip(texts), "text string")))


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude


def test_try_timestamp_requires_exact_format(spark):
    session_dst_gap_time = "2024-03-31 02:30:00"
    valid = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    valid.append(session_dst_gap_time)
    # Synthetic timestamps, deliberately malformed for this test.
    invalid = [
        *(
            "",
            "2024-03-01",
            "2024-03-01T10:00:00",
            "2024-3-1 10:00:00",
            "2024-03-01 10:00:00.0",
        ),
        *(
            " 2024-03-01 10:00:00",
            "2024-03-01 10:00:00\n",
            "2024-03-01 10:00:00Z",
            None,
        ),
        *("0000-01-01 00:00:00", "2023-02-29 10:00:00", "2024-03-01 24:00:00"),
        *("2024-03-01 23:59:60", "２０２４-03-01 10:00:00"),
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate_texts(spark, times.try_timestamp, list(expected)) == expected


def test_timestamp_repair_fixes_only_padding_separator_and_fraction(spark):
    expected = {
        "\t2024-03-01T10:00:59.999\r\n": "2024-03-01 10:00:59",
        "2024-03-01T10:00:00.5Z": "2024-03-01 10:00:00.5Z",
        "2024-3-1T10:00:00": "2024-3-1T10:00:00",
        "2024-03-01 10:00:00.": "2024-03-01 10:00:00.",
        None: None,
    }
    assert evaluate_texts(spark, times.mend_time_text, list(expected)) == expected


@property_test_settings
@given(batches(st.tuples(st.datetimes(), st.datetimes())))
def test_hours_between_counts_hour_boundaries_crossed(spark, pairs):
    day = datetime(2024, 3, 31)
    minute_offsets = [(659, 661), (650, 610), (661, 659), (90, 210), (150, 180)]
    pairs = pairs + [
        tuple(day + timedelta(minutes=minute) for minute in pair)
        for pair in minute_offsets
    ]

    def truncate_to_hour(timestamp):
        return timestamp.replace(minute=0, second=0, microsecond=0)

    expected = [
        (truncate_to_hour(end) - truncate_to_hour(start)) // timedelta(hours=1)
        for start, end in pairs
    ]
    actual = evaluate(
        spark, times.hours_between, pairs, "a timestamp_ntz, b timestamp_ntz"
    )
    assert actual == expected


def test_timestamp_truncation_ignores_session_time_zone(spark):
    dst_gap_time = times.wall_clock(datetime(2024, 3, 31, 2, 30))
    hour = times.hour_start(times.hour_index(dst_gap_time))
    actual = (
        spark.range(1)
        .select(
            hour,
            times.truncate_to_day(dst_gap_time),
            times.truncate_to_month(dst_gap_time),
        )
        .first()
    )
    assert tuple(actual) == (
        datetime(2024, 3, 31, 2),
        date(2024, 3, 31),
        date(2024, 3, 1),
    )


def test_try_number_parses_valid_input_and_returns_null_otherwise(spark):
    expected = {
        "1200.5": 1201,
        "-12.5": -13,
        " +7 ": 7,
        ".5": 1,
        "5.": 5,
        "1.234E+03": 1234,
    }
    expected |= {"9" * 38: 10**38 - 1, "0" * 50 + "1": 1, "0." + "4" * 60: 0, "5e-1": 1}
    expected |= {
        "0e99": 0,
        "-0.0E+99999999999": 0,
        "1e-999999999": 0,
        "1e-99999999999999": 0,
    }
    expected |= dict.fromkeys(
        ["9" * 39, "9" * 38 + ".5", "1e38", "1e999999999", "1e99999999999"]
    )
    expected |= dict.fromkeys(
        ["", " ", ".", "e5", "1e", "1,200", "1_000", "12 kg", "NaN", "--1"]
    )
    expected |= dict.fromkeys(["Infinity", "0x10", "1d", "\t1", "1\n", "１２", None])
    assert evaluate_texts(spark, numbers.try_number, list(expected)) == expected


@property_test_settings
@given(batches(st.from_regex(NUMERIC_PATTERN, fullmatch=True)))
def test_numbers_round_half_away_from_zero(spark, texts):
    def parse_exact(text):
        if not re.match(r"[+-]?\.?[0-9]", text):
            return None
        rounded = round_half_away_from_zero(Fraction(Decimal(text)))
        return rounded if abs(rounded) < 10**38 else None

    assert evaluate_texts(spark, numbers.try_number, texts) == {
        t: parse_exact(t) for t in texts
    }


@property_test_settings
@given(batches(st.tuples(st.integers(0, 10**13), st.integers(1, 10**13)).map(sorted)))
def test_percentages_are_exact(spark, pairs):
    pairs = pairs + [(2, 3), (1, 800), (0, 1), (1, 1)]
    expected = [
        Decimal(round_half_away_from_zero(Fraction(10_000 * a, b))) / 100
        for a, b in pairs
    ]
    assert (
        evaluate(spark, numbers.percentage, pairs, "part long, total long") == expected
    )


def test_to_whole_rounds_instead_of_truncating(spark):
    values = zip([2.5, 24.5, 2.49, -2.5, None])
    assert evaluate(spark, numbers.to_whole, values, "value double") == [
        3,
        25,
        2,
        -3,
        None,
    ]

import random
import sys
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import lit

from marketlake.functions import numbers, periods, text, times
from marketlake.functions.dictionaries import extract_dictionary_fields
from marketlake.functions.periods import Period
from marketlake.plans.overviews import INSIGHT_FIELDS
from tests.support import make_timestamp, table


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values, preserving input order."""

    def run(function, values, data_type="string"):
        input_df = table(spark, f"n int, x {data_type}", *enumerate(values))
        results = input_df.select("n", function("x").alias("y")).toArrow().sort_by("n")
        return results["y"].to_pylist()

    return run


def test_trim_removes_only_unicode_whitespace(evaluate):
    spaces = [
        chr(c)
        for c in range(sys.maxunicode)
        if chr(c).isspace() and not 0x1C <= c <= 0x1F
    ]
    assert evaluate(text.trimmed, [f"{s}a b{s}{s}" for s in spaces]) == ["a b"] * len(
        spaces
    )
    assert evaluate(text.trimmed, ["\u200ba", None]) == ["\u200ba", None]


def test_clean_value_replaces_null_like_strings_with_default(evaluate):
    values = [None, "", "\xa0", "NaN", " <NA> ", "none", "NULL", " Nano "]
    assert evaluate(text.clean_value, values) == ["N/A"] * 7 + ["Nano"]


@pytest.mark.parametrize("value", ["ổặ1", "a value too long to spell out"])
def test_equality_ignores_case_but_not_padding(evaluate, value):
    candidates = [value, value.upper(), value.title(), f" {value}"]
    actual = evaluate(
        lambda column: text.equals_ignoring_case(column, value), candidates
    )
    assert actual == [True, True, True, False]


@pytest.mark.parametrize("rest", ["", ".x", " (a) long+ tail\n"])
def test_case_insensitive_match_is_consistent_across_string_lengths(evaluate, rest):
    kelvin_sign = "\u212a"
    candidates = [
        f"K{rest.upper()}",
        kelvin_sign + rest,
        f"k{rest}\n",
        f"k{rest}".replace(".", "y"),
    ]
    actual = evaluate(
        lambda column: text.equals_ignoring_case(column, f"k{rest}"), candidates
    )
    assert actual == [True, False, False, "." not in rest]


def test_as_percent_scales_fractions_and_preserves_percentages(evaluate):
    values = [0.25, -1.0, 1.0, 1.5, -34.0, None]
    assert evaluate(numbers.as_percent, values, "double") == [
        25,
        -100,
        100,
        1.5,
        -34,
        None,
    ]


def test_non_numeric_strings_fall_back_to_default(evaluate):
    values = ["1.5", "n/a", "NaN", None]
    assert evaluate(
        lambda column: numbers.to_double_or_default(column, 9.0), values
    ) == [1.5, 9, 9, 9]


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_divisor(evaluate):
    actual = evaluate(
        lambda x: numbers.rounded_ratio(lit(1.0), x), [8, -8, 0, None], "double"
    )
    assert actual == [0.13, -0.13, None, None]


def test_two_decimal_formatting_matches_python_float_rounding(evaluate):
    rng = random.Random(1)
    values = [n / 1000 for n in range(-3000, 3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 12) for _ in range(3000)]
    assert evaluate(numbers.two_decimals_text, values, "double") == [
        f"{v:.2f}" for v in values
    ]


def test_vietnamese_number_formatting(evaluate):
    values = [1234567.891, 2.5, 3.0, 1000.0, 0.999, -0.001, None]
    expected = ["1.234.567,89", "2,50", "3", "1.000", "1", "-0", ""]
    assert evaluate(numbers.vietnamese_number_text, values, "double") == expected


def test_parse_instant_applies_offset_or_defaults_to_utc(evaluate):
    valid_cases = {
        "2026-06-01T12:00:00.000000+07:00": make_timestamp(1, 5),
        "2026-06-01T05:00:00Z": make_timestamp(1, 5),
        "2026-06-01 05:00:00": make_timestamp(1, 5),
        "2026-06-01T05:00": make_timestamp(1, 5),
        "2026-06-01T06:00+01:00": make_timestamp(1, 5),
        "2026-06-01": make_timestamp(1),
    }
    invalid_inputs = [None, "", "nan", "2026", "12:00:00", "2026-02-30T00:00:00Z"]
    assert evaluate(times.parse_instant, valid_cases) == list(valid_cases.values())
    assert evaluate(times.parse_instant, invalid_inputs) == [None] * len(invalid_inputs)


def test_utc_conversions_are_unaffected_by_session_timezone_dst_gap(evaluate):
    timestamps = [datetime(2026, 3, 8, 2, 30, 1, 5, timezone.utc), None]
    expected = {
        times.utc_date: date(2026, 3, 8),
        times.utc_hour_start: make_timestamp(8, 2, month=3),
        times.compact_utc_text: "20260308023001",
        times.iso_text: "2026-03-08T02:30:01.000005+00:00",
    }
    for function, value in expected.items():
        assert evaluate(function, timestamps, "timestamp") == [value, None]


def test_period_columns_are_detected_by_name():
    names = [
        "item",
        "y2025",
        "y2031_q3",
        "2024-Năm",
        "2024-Q1",
        "y2025_note",
        "retrieved_at",
    ]
    actual = periods.find_period_columns(names)
    assert list(actual.values()) == [
        Period(2025),
        Period(2031, 3),
        Period(2024),
        Period(2024, 1),
    ]
    assert [actual["y2025"].label, actual["y2031_q3"].label] == ["2025-Năm", "2031-Q3"]


def test_lookback_includes_current_year():
    assert periods.first_lookback_year(date(2026, 8, 31), 10) == 2017
    with pytest.raises(ValueError, match="at least one year"):
        periods.first_lookback_year(date(2026, 8, 31), 0)


# The analyst views below, including the malformed ones, are synthetic test data.
NULL_FIELDS = (None, None, None, None)
ANALYST_VIEW_CASES = {
    "{}": (True, *NULL_FIELDS),
    "{'rating': 'BUY', 'targetPrice': 12, 'upgraded': False,}": (
        True,
        12.0,
        "BUY",
        False,
        None,
    ),
    "{'targetPrice': -1.5e3}": (True, -1500, None, None, None),
    "{'note': \"It's None {x}\"}": (True, None, None, None, "It's None {x}"),
    r"{'note': 'a\'b\n\x41ổ\d'}": (True, None, None, None, "a'b\nAổ\\d"),
    r"{'note': '\ud83d\ude00 \ud83d'}": (True, None, None, None, "😀 \ufffd"),
    "{'old': {'rating': 'SELL'}, 'tags': [1, None], 'rating': None}": (
        True,
        *NULL_FIELDS,
    ),
    "{'targetPrice': True, 'rating': 5, 'upgraded': 1, 'note': []}": (
        True,
        *NULL_FIELDS,
    ),
    "{'rating': 'A', 'rating': 'B'}\n ": (True, None, "B", None, None),
    "{'rating': 'BUY'": (False, *NULL_FIELDS),
    "{'rating': 'BUY'} and more": (False, *NULL_FIELDS),
    "{'rating': 'BUY', 'targetPrice': nan}": (False, *NULL_FIELDS),
    "{'rating': print('x')}": (False, *NULL_FIELDS),
    '{"upgraded": true}': (False, *NULL_FIELDS),
    "{'BUY'}": (False, *NULL_FIELDS),
    "{[]: 1}": (False, *NULL_FIELDS),
    "{'a': " + "[" * 5000: (False, *NULL_FIELDS),
}


def test_dictionary_strings_are_parsed_as_python_literals(evaluate):
    actual = evaluate(
        lambda column: extract_dictionary_fields(column, INSIGHT_FIELDS),
        ANALYST_VIEW_CASES,
    )
    assert [tuple(view.values()) for view in actual] == list(
        ANALYST_VIEW_CASES.values()
    )

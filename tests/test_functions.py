"""Test column expressions against pure Python implementations and published reference values."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest

from notegauge.functions import dates, exact, labels, significance, text
from tests.building import make_df


def apply_to_values(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("value")).collect()]


def assert_maps(spark, function, data_type, expected):
    assert (
        dict(zip(expected, apply_to_values(spark, function, data_type, expected)))
        == expected
    )


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def test_mean_rounding_matches_exact_fraction_arithmetic(spark):
    rng = random.Random(1)
    sizes = [rng.choice([2, 4, 8, 20]) for _ in range(1500)]
    groups = [[rng.randint(-200, 30000) for _ in range(size)] for size in sizes]
    rows = [
        (group_id, cents / 100)
        for group_id, group in enumerate(groups)
        for cents in group
    ]
    grouped = make_df(spark, "number int, value double", rows).groupBy("number")
    means_df = grouped.agg(exact.mean("value", 1), exact.mean("value", 3))
    for group_id, mean_1dp, mean_3dp in means_df.collect():
        mean = Fraction(sum(groups[group_id]), 100 * len(groups[group_id]))
        assert (mean_1dp, mean_3dp) == (
            round_half_away_from_zero(mean, 1),
            round_half_away_from_zero(mean, 3),
        )


def test_percent_rounds_half_away_from_zero_and_handles_zero_denominator(spark):
    df = make_df(
        spark,
        "part bigint, whole bigint",
        [(1, 16), (-1, 16), (23, 80), (1, 0), (0, 5)],
    )
    percentages = [
        row[0] for row in df.select(exact.percent("part", "whole")).collect()
    ]
    assert percentages == [6.3, -6.3, 28.8, None, 0.0]


def test_value_equal_to_percent_threshold_is_neither_below_nor_above(spark):
    df = make_df(
        spark, "value double, base double", [(n * 11 / 100, n / 10) for n in range(900)]
    )
    is_below_or_above = exact.is_below("value", 110, "base") | exact.is_above(
        "value", 110, "base"
    )
    assert df.where(is_below_or_above).isEmpty()


def test_title_case_and_strip_match_python(spark):
    rng = random.Random(2)
    values = ["".join(rng.choices("aZéÉß -'7\t  \n", k=n % 12)) for n in range(600)]
    normalized = apply_to_values(
        spark, lambda value: text.title_case(text.strip(value)), "string", values
    )
    assert normalized == [value.strip().title() for value in values]


def test_capitalize_preserves_whitespace(spark):
    expected = {"NOT STATED": "Not stated", " m": " m", "é": "É", "": "", None: None}
    assert_maps(spark, text.capitalize, "string", expected)


def test_to_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["1e3", "1,000", "7.", ".5", "NaN", "0x1", "7d", "٣", "", None]
    )
    assert_maps(
        spark, text.to_number, "string", {" +7.50\t": 7.5, "-3": -3.0, **invalid_cases}
    )


def test_parse_utc_converts_offsets_and_returns_null_for_invalid_input(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2023-12-31T23:45:00-00:30": datetime(2024, 1, 1, 0, 15),
        "2024-03-01T00:10:00+05:30": datetime(2024, 2, 29, 18, 40),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T10:00:60Z": None,
        "2024-01-01T10:00:00+01:60": None,
        "2024-01-01T10:00:00": None,
        "2024-01-01T10:00:00Z\n": None,
    }
    assert_maps(spark, dates.parse_utc, "string", expected)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", "2024-02-09 ", "0000-01-01"]
    )
    assert_maps(
        spark,
        dates.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **invalid_cases},
    )


def test_elapsed_time_ignores_daylight_saving(spark):
    timestamps = (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30, 0, 1))
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", [timestamps])
    assert df.select(dates.micros_between("start", "end")).first()[0] == 3_600_000_001


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.month_label, "2024-12"),
        (dates.month_name, "December"),
        (dates.day_name, "Sunday"),
        (dates.is_weekend, True),
        (dates.date_key, 20241201),
    ],
)
def test_calendar_attributes(spark, function, expected):
    cases = {datetime(2024, 12, 1, 23, 59): expected, None: None}
    assert_maps(spark, function, "timestamp_ntz", cases)


def test_labels_fall_back_to_default(spark):
    def label_by_range(value):
        return labels.map_by_range(value, {"low": (1, 6), "high": (7, 9)})

    def label_by_keyword(value):
        return labels.map_by_keyword(
            value, [("b%", "first"), ("a", "second")], "neither"
        )

    assert_maps(
        spark,
        label_by_range,
        "int",
        {0: None, 1: "low", 6: "low", 7: "high", 10: None, None: None},
    )
    assert_maps(
        spark,
        label_by_keyword,
        "string",
        {"ab%": "first", "abc": "second", None: "neither"},
    )


def compute_p_values(spark, cases):
    df = make_df(spark, "t double, freedom double", cases)
    return [
        row[0] for row in df.select(significance.t_p_value("t", "freedom")).collect()
    ]


def test_p_values_match_t_table_critical_values(spark):
    critical_values = [
        (12.7062, 1),
        (4.3027, 2),
        (2.2281, 10),
        (-2.0423, 30),
        (1.96, 1e12),
    ]
    assert compute_p_values(spark, critical_values) == pytest.approx(
        [0.05] * 5, abs=1e-5
    )


def test_p_values_match_closed_form_solutions(spark):
    t_stats = [0, 1e-6, 0.01, 0.5, 1, 3, 8, 1e3, 1e9]
    closed_forms = {
        1: lambda t: 1 - 2 * math.atan(t) / math.pi,
        2: lambda t: 1 - t / math.sqrt(2 + t * t),
        1e15: lambda t: math.erfc(t / math.sqrt(2)),
    }
    for degrees_of_freedom, closed_form in closed_forms.items():
        actual = compute_p_values(spark, [(t, degrees_of_freedom) for t in t_stats])
        assert actual == pytest.approx([closed_form(t) for t in t_stats], abs=1e-9)

"""Test column expressions against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hooplake.functions import events, seasons
from hooplake.functions.sql_text import quote_identifier, quote_literal


def evaluate_cases(spark, column_fn, cases):
    """Evaluate a column function on each tuple of literal arguments and return the results."""
    exprs = (column_fn(*(F.lit(value) for value in args)) for args in cases)
    return list(spark.range(1).select(*exprs).first())


def assert_evaluates_to(spark, column_fn, expected):
    cases = [case if isinstance(case, tuple) else (case,) for case in expected]
    assert dict(zip(expected, evaluate_cases(spark, column_fn, cases))) == expected


def test_seasons_start_on_october_first(spark):
    expected = {
        date(2024, 9, 30): "2023-24",
        date(2024, 10, 1): "2024-25",
        date(1999, 10, 1): "1999-00",
        date(2009, 1, 15): "2008-09",
    }
    assert_evaluates_to(spark, seasons.season_label, expected | {None: None})
    assert {day: seasons.season_of(day) for day in expected} == expected
    assert seasons.season_start(date(2025, 4, 1)) == date(2024, 10, 1)
    assert seasons.day_before(date(2024, 3, 1)) == date(2024, 2, 29)


def test_only_valid_iso_dates_are_parsed(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "02/09/2024",
        "0000-01-01",
        "2024",
        "",
    ]
    assert_evaluates_to(
        spark,
        seasons.real_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_first_digit_of_season_code_determines_season_type(spark):
    expected = {
        22024: "regular_season",
        62024: "regular_season",
        42024: "post_season",
        5: "post_season",
    }
    assert_evaluates_to(
        spark,
        seasons.season_type,
        expected | dict.fromkeys([12024, 32024, 92024, -22024, 0, None]),
    )


def test_clock_parts_are_all_parsed_or_all_null(spark):
    malformed_cases = dict.fromkeys(
        ["PT7M41.00S", "PT-1M02.03S", "7:41", ""], [None] * 3
    )
    expected = {"PT00M03.50S": [0, 3, 50], "..11.43.00": [11, 43, 0]} | malformed_cases
    assert_evaluates_to(
        spark, lambda clock: F.array(*events.parse_clock_parts(clock)), expected
    )


def test_action_type_is_inferred_only_when_empty(spark):
    expected = {
        ("", "BLK STL"): "Block",
        ("", "Oak STEAL (1)"): "Steal",
        ("", "block"): "",
        ("", None): "",
        (None, "BLOCK"): None,
        ("Foul", "BLOCK"): "Foul",
    }
    assert_evaluates_to(spark, events.filled_action_type, expected)


def test_points(spark):
    expected = {
        ("Made Shot", 3, "MISS"): 3,
        ("Made Shot", None, ""): 0,
        ("Missed Shot", 2, ""): 0,
        ("Free Throw", 0, None): 1,
        ("Free Throw", 0, "MISS Oak"): 0,
        (None, 2, ""): 0,
    }
    assert_evaluates_to(spark, events.points, expected)


def test_running_score_requires_two_valid_scores(spark):
    null_cases = dict.fromkeys(
        [("0", "00"), ("", "2"), (" 1", "2"), ("12345", "2"), ("-1", "2")]
    )
    assert_evaluates_to(
        spark, events.running_score, {("007", "0"): (7, 0)} | null_cases
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${env:HOME}", "line\nbreak", "a`b.c"]
)
def test_quoted_literals_and_identifiers_round_trip(spark, text):
    result_df = spark.sql(
        f"SELECT {quote_literal(text)} AS {quote_identifier('a`b.c')}"
    )
    assert result_df.first().asDict() == {"a`b.c": text}

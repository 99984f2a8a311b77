"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratinglab.functions import numeric, parsing, scale, times, titles
from ratinglab.functions.columns import number_sql
from ratinglab.sources.tables import create_small_table
from tests.made_up import INFINITY, NAN

LAST_SECOND_OF_2000 = 978_307_199


def month_start_s(column):
    return F.unix_seconds(times.rating_month(column))


CASES = {
    scale.is_on_scale: (
        "double",
        [
            (0.5, True),
            (5.0, True),
            (0.0, False),
            (5.5, False),
            (3.7, False),
            (NAN, False),
        ],
    ),
    scale.is_half_rating: (
        "double",
        [
            (4.0, False),
            (3.5, True),
            (-0.25, True),
            (NAN, None),
            (-INFINITY, None),
            (None, None),
        ],
    ),
    scale.clamp: ("double", [(0.2, 0.5), (5.75, 5.0), (3.3, 3.3), (None, None)]),
    times.rating_day: (
        "bigint",
        [(-1, date(1969, 12, 31)), (0, date(1970, 1, 1)), (None, None)],
    ),
    times.rating_year: (
        "bigint",
        [(LAST_SECOND_OF_2000, 2000), (-(2**31), 1901), (2**31 - 1, 2038)],
    ),
    times.day_of_year: (
        "bigint",
        [(LAST_SECOND_OF_2000, 366), (LAST_SECOND_OF_2000 + 1, 1)],
    ),
    times.is_am: (
        "bigint",
        [(951_825_599, True), (951_825_600, False), (-1, False), (0, True)],
    ),
    month_start_s: ("bigint", [(LAST_SECOND_OF_2000, 975_628_800), (-1, -31 * 86_400)]),
    titles.release_year: (
        "string",
        [
            ("2001: X (1968)", 1968),
            ("A (1999) (2004)", 1999),
            ("B (２０１６)", None),
            ("", None),
        ],
    ),
    titles.primary_genre: (
        "string",
        [
            ("War |Drama", "War "),
            ("|Drama", None),
            ("", ""),
            ("Drama", "Drama"),
            (None, None),
        ],
    ),
    titles.is_multi_genre: (
        "string",
        [("A|B", True), ("A", False), ("", False), (None, None)],
    ),
    titles.genre_names: (
        "string",
        [("|War | war|Drama ", ["war", "drama"]), (None, [])],
    ),
    titles.title_key: (
        "string",
        [(" CAFÉ  X ", "cafÉ  x"), ("  ", None), ("\tA", "\ta")],
    ),
    parsing.parse_id: (
        "string",
        [
            (" -007 ", -7),
            ("12.5", None),
            ("+1", None),
            ("1\n", None),
            (str(2**63), None),
        ],
    ),
    parsing.parse_rating: (
        "string",
        [
            ("3.5", 3.5),
            ("99", 99.0),
            ("NaN", None),
            ("3,5", None),
            ("3.", None),
            ("1e0", None),
        ],
    ),
    parsing.parse_epoch: (
        "string",
        [(str(-(2**31)), -(2**31)), (str(2**31), None), ("", None)],
    ),
    numeric.round_half_even: ("double", [(2.5, 2.0), (3.5, 4.0), (2.51, 3.0)]),
    numeric.power_of_two_floor: (
        "bigint",
        [(1, 1), (7, 4), (8, 8), (2**53 - 1, 2**52)],
    ),
    numeric.power_of_ten_floor: (
        "bigint",
        [(9, 1), (1000, 1000), (10**16 - 1, 10**15)],
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    data_type, cases = CASES[function]
    input_df = create_small_table(
        spark, [(value,) for value, _ in cases], f"given {data_type}"
    )
    results = [result for (result,) in input_df.select(function("given")).collect()]
    assert results == [expected for _, expected in cases]


def test_fields_split_left_to_right_on_a_literal_separator(spark):
    lines_df = create_small_table(spark, [("a:::b::::c",), ("a|b",)], "line string")
    assert lines_df.select(*parsing.split_fields("line", 3)).collect() == [
        ("a", ":b", ""),
        ("a|b", None, None),
    ]
    assert lines_df.select(*parsing.split_fields("line", 2, "|")).collect()[1] == (
        "a",
        "b",
    )


def test_percent_change_is_null_for_first_row_and_after_zero(spark):
    series_df = create_small_table(
        spark, enumerate([1.0, 0.9, 0.81, 0.0, 2.0]), "step int, value double"
    )
    change = numeric.percent_change(
        "value", F.lag("value").over(Window.orderBy("step"))
    )
    rounded = series_df.select(numeric.round_half_even(change, 3)).collect()
    assert [value for (value,) in rounded] == [None, -10.0, -10.0, -100.0, None]


def test_rmse_skips_rows_without_a_prediction(spark):
    df = create_small_table(
        spark, [(4.0, 1.0), (1.0, 5.0), (3.0, None)], "rating double, pred double"
    )
    assert df.agg(numeric.rmse()).first()[0] == pytest.approx(12.5**0.5)


def test_numeric_literals_are_exact(spark):
    values = (0.1 + 0.2, -1e-300, 1e22, 2**62, None)
    assert spark.range(1).selectExpr(*map(number_sql, values)).first() == values

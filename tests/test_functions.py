"""Tests for string, date and geospatial column expressions."""

import sys
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from tests.support.plain import great_circle_distance_m
from tripmart.functions import dates, geo, sql, text
from tripmart.schemas import DOUBLE, TEXT, WALL_CLOCK, schema
from tripmart.session import create_local_df

VALID_MONTHS = {"2024-01": "202401", "202412": "202412", "20-24-0-7": "202407"}
INVALID_MONTHS = [
    "2024-13",
    "202400",
    "2024-1",
    "2024-01-01",
    " 202401",
    "202401\n",
    "２０２４01",
    "",
]


def evaluate(spark, column, data_type, values):
    """Evaluate the `column` expression over `values`, supplied as an input column named `x`."""
    df = create_local_df(spark, [(value,) for value in values], schema(x=data_type))
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("wrong", INVALID_MONTHS)
def test_parse_month_rejects_invalid_input(wrong):
    with pytest.raises(ValueError, match="not a month"):
        dates.parse_month(wrong)


def test_scalar_and_column_month_parsers_agree(spark):
    assert {
        raw_month: dates.parse_month(raw_month) for raw_month in VALID_MONTHS
    } == VALID_MONTHS
    parsed = evaluate(
        spark,
        dates.try_parse_month(col("x")),
        TEXT,
        [*VALID_MONTHS, *INVALID_MONTHS, None],
    )
    assert parsed == [*VALID_MONTHS.values()] + [None] * (len(INVALID_MONTHS) + 1)


def test_spaces_match_unicode_space_separators():
    all_chars = map(chr, range(sys.maxunicode))
    assert list(text.SPACES) == [
        char for char in all_chars if unicodedata.category(char) == "Zs"
    ]


def test_trim_preserves_tabs_case_and_inner_spaces(spark):
    cases = {
        " a  B ": "a  B",
        "\u00a0é\u2003 ": "é",
        "\ta ": "\ta",
        " \u3000": None,
        None: None,
    }
    assert evaluate(spark, text.trimmed_or_null("x"), TEXT, cases) == list(
        cases.values()
    )


def test_clock_seconds_floors_fractional_seconds_before_and_after_epoch(spark):
    values = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1970, 1, 1, 0, 0, 1, 999_999),
    ]
    assert evaluate(spark, expr(dates.clock_seconds_sql("x")), WALL_CLOCK, values) == [
        -1,
        1,
    ]


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    values = [datetime(2024, 3, 10, 2, 30)]
    assert evaluate(spark, dates.hour_start("x"), WALL_CLOCK, values) == [
        datetime(2024, 3, 10, 2)
    ]


def test_haversine_requires_valid_coordinates(spark):
    distance = geo.haversine_m("x", "179.5", "-40", "-0.5")
    actual = evaluate(spark, distance, DOUBLE, [10.0, 40.0, 90.5, float("nan"), None])
    assert actual[:2] == pytest.approx(
        [great_circle_distance_m(10, 179.5, -40, -0.5), 20_015_087]
    )
    assert actual[2:] == [None, None, None]


def test_sql_literal_round_trips_special_characters(spark):
    value = "it's \\ 100%"
    assert spark.sql(f"SELECT {sql.literal(value)}").first()[0] == value

"""Tests for field parsers and date/time functions. The malformed inputs are synthetic."""

import datetime

from pyspark.sql import functions as F

from airloom.functions import clock, parsing
from airloom.functions.measures import aqi_category, two_decimals
from airloom.sources.feed import validate_lines
from tests.comparison import assert_rows_equal, at
from tests.odd_tables import INF, NAN


def assert_expression_results(
    frame, column_fn, cases: dict, data_type: str = "string"
) -> None:
    input_df = frame(([value] for value in cases), f"given {data_type}")
    assert_rows_equal(
        input_df.withColumn("result", column_fn(F.col("given"))), cases.items()
    )


def test_parses_timestamps(frame):
    unparsable = (
        "",
        "2024",
        "2024-03-01",
        "2024-03-01 04:00",
        "2024-3-1 04:00:00",
        "2023-02-29 04:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 04:00:60",
        "2024-03-01 04:00:00 CET",
        "2024-03-01 04:00:00+25:00",
        "٢٠٢٤-03-01 04:00:00",
        "now",
        None,
    )
    cases = {
        "2024-03-01 04:00:00": at(4),
        "\t 2024-03-01 04:00:00 \r": at(4),
        "2024-03-01T04:00:00Z": at(4),
        "2024-03-01T09:30:00+05:30": at(4),
        "2024-03-01 09:30:00+0530": at(4),
        "2024-02-29T23:00:00-05": at(4),
        "2024-03-01 04:00:00.25": at(4, milliseconds=250),
        "2024-03-01 04:00:00.123456789Z": at(4, microseconds=123_456),
    }
    assert_expression_results(
        frame, parsing.parse_instant, cases | dict.fromkeys(unparsable)
    )


def test_parses_numbers(frame):
    unparsable = (
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "0x1p3",
        "1_0",
        "1 2",
    )
    cases = {
        "12": 12.0,
        " -0.5\t": -0.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.25E2": 125.0,
        "1e-2": 0.01,
    }
    assert_expression_results(
        frame, parsing.parse_number, cases | dict.fromkeys(unparsable)
    )


def test_parses_numbers_with_decimal_comma(frame):
    unparsable = ("", "1.5", "+1", ",5", "5,", "1,2,3", "1e2")
    cases = {"13,9": 13.9, " -4 ": -4.0, "007,50": 7.5}
    assert_expression_results(
        frame, parsing.parse_comma_number, cases | dict.fromkeys(unparsable)
    )


def test_aqi_category_upper_bounds_are_inclusive(frame):
    cases = {
        -1.0: "Good",
        50.0: "Good",
        50.01: "Moderate",
        100.0: "Moderate",
        100.01: "Unhealthy",
    }
    assert_expression_results(
        frame,
        aqi_category,
        cases | dict.fromkeys((None, NAN, INF, -INF), "Unknown"),
        "double",
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(frame):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675 - 1e-12: 2.68,
        2.675 - 1e-6: 2.67,
        0.0: 0.0,
    }
    assert_expression_results(frame, two_decimals, cases, "double")


def test_datetime_functions_use_utc_before_and_after_epoch(frame):
    pre_epoch = datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000)
    datetime_fns = (clock.utc_date, clock.utc_hour, clock.hour_start, clock.utc_text)
    timestamps_df = frame([[pre_epoch], [at(23, minutes=30)]], "ts timestamp")
    assert_rows_equal(
        timestamps_df.select(*(fn("ts").alias(fn.__name__) for fn in datetime_fns)),
        [
            (
                pre_epoch.date(),
                23,
                datetime.datetime(1969, 12, 31, 23),
                "1969-12-31 23:59:59.5",
            ),
            (at().date(), 23, at(23), "2024-03-01 23:30:00"),
        ],
    )


def test_validate_lines_reports_first_failed_check(frame):
    cases = {
        " \t": "blank",
        "never,,": "too_few_fields",
        "never,,ozone,x": "bad_time",
        "2024-03-01 04:00:00,,ozone,x": "no_region",
        "2024-03-01 04:00:00, ,PM2.5 ,x": "unknown_metric",
        "2024-03-01 04:00:00,Alder,,1": "unknown_metric",
        "2024-03-01 04:00:00,Alder,PM2.5,x": "bad_value",
        "2024-03-01 04:00:00,Alder,PM2.5,12,5": None,
    }
    lines_df = frame(([line] for line in cases), "line string")
    assert_rows_equal(validate_lines(lines_df).select("line", "reason"), cases.items())

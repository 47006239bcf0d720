"""Test iterative outlier replacement against a reference that rewrites all values on each pass."""

import math
import random
import statistics

import pytest

from airloom.operators.iterative_cleaning import (
    MAX_PASSES,
    replace_outliers_iteratively,
)
from airloom.plans.cleaning import iterative_outlier_replacement
from airloom.schemas import MEASURE_COLUMNS
from tests import odd_tables
from tests.comparison import assert_rows_equal, at


def clean_column(raw_values: list, max_passes: int) -> tuple[list, list]:
    values = [
        value if value is not None and math.isfinite(value) else None
        for value in raw_values
    ]
    valid_values = [value for value in values if value is not None]
    if not valid_values:
        return values, []
    fill_value = statistics.mean(valid_values)
    values, passes = [fill_value if value is None else value for value in values], []
    for pass_number in range(1, max_passes + 1):
        mean = statistics.mean(values)
        stddev = statistics.stdev(values) if len(values) > 1 else None
        outliers = [
            stddev is not None and abs(value - mean) > 3 * stddev for value in values
        ]
        passes.append((pass_number, mean, stddev, sum(outliers)))
        values = [
            mean if is_outlier else value for value, is_outlier in zip(values, outliers)
        ]
        if not any(outliers):
            break
    return values, passes


def clean_table(rows: list[tuple], max_passes: int = MAX_PASSES) -> tuple[list, list]:
    timestamps, regions, *raw_columns = zip(*rows)
    columns, passes = zip(*(clean_column(column, max_passes) for column in raw_columns))
    report = [
        (measure, *step)
        for measure, steps in zip(MEASURE_COLUMNS, passes)
        for step in steps
    ]
    return list(zip(timestamps, regions, *columns)), report


def make_cascading_outliers() -> list[tuple]:
    """Build rows whose early means are so skewed that imputed and replaced values become outliers."""
    rng = random.Random(3)
    values = (
        [rng.gauss(20, 2) for _ in range(300)] + [None] * 4 + [40.0, 900.0, 3e4, 1e6]
    )
    return [(at(hour), "Alder", value, 7.7, None) for hour, value in enumerate(values)]


@pytest.mark.parametrize(
    ("rows", "max_passes"),
    [
        pytest.param(make_cascading_outliers(), MAX_PASSES, id="nested glitches"),
        pytest.param(make_cascading_outliers(), 2, id="stopped early"),
        pytest.param(
            [(at(), None, 1.5, odd_tables.NAN, -3.0)], MAX_PASSES, id="one row"
        ),
    ],
)
def test_readings_and_report_match_reference(frame, rows, max_passes):
    expected_readings, expected_report = clean_table(rows, max_passes)
    result = replace_outliers_iteratively(frame(rows), max_passes)
    assert_rows_equal(result.report, expected_report)
    assert_rows_equal(result.readings, expected_readings)


def test_report_matches_reference_on_edge_cases(spark, odd_dir):
    assert_rows_equal(
        iterative_outlier_replacement(spark, odd_dir),
        clean_table(odd_tables.READINGS)[1],
    )


def test_empty_table_reports_no_passes(spark, empty_dir):
    assert iterative_outlier_replacement(spark, empty_dir).isEmpty()

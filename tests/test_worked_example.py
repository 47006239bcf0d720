"""Test operators against known results for about 36 hours of one station's data plus one later reading."""

import datetime

import pytest
from pyspark.sql import functions as F

from airloom import schemas
from airloom.operators import averages, categories, correlation, ranking, rolling
from airloom.operators.features import engineer_features
from airloom.operators.predictions import error_metrics
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize
from tests.comparison import assert_rows_equal, to_tuples

START = datetime.datetime(2004, 3, 10, 18)

# Each group of four values holds hours since START, PM2.5, temperature and humidity.
SAMPLE_MEASUREMENTS = """
    0 2.6 13.6 48.9     1 2.0 13.3 47.7     2 2.2 11.9 54.0     3 2.2 11.0 60.0
    4 1.6 11.2 59.6     5 1.2 11.2 59.2     6 1.2 11.3 56.8     7 1.0 10.7 60.0
    8 0.9 10.7 59.7     9 0.6 10.3 60.2    11 0.7 11.0 56.2    12 0.7 10.5 58.1
   13 1.1 10.2 59.6    14 2.0 10.8 57.4    15 2.2 10.5 60.6    16 1.7 10.8 58.4
   17 1.5 10.5 57.9    18 1.6  9.5 66.8    19 1.9  8.3 76.4    20 2.9  8.0 81.1
   21 2.2  8.3 79.8    22 2.2  9.7 71.2    23 2.9  9.8 67.6    24 4.8 10.3 64.2
   25 6.9  9.7 69.3    26 6.1  9.6 67.8    27 3.9  9.1 64.0    28 1.5  8.2 63.4
   29 1.0  8.2 60.8    30 1.7  8.3 58.5    31 1.9  7.7 59.7    32 1.4  7.1 61.8
   33 0.8  7.0 62.3   336 2.7 10.7 68.5
"""


@pytest.fixture(scope="module")
def features(spark):
    values = iter(map(float, SAMPLE_MEASUREMENTS.split()))
    rows = [
        (START + datetime.timedelta(hours=hours), "Station", *measures)
        for hours, *measures in zip(values, values, values, values)
    ]
    result = engineer_features(
        create_small_dataframe(spark, rows, schemas.READINGS_SCHEMA)
    )
    return materialize(result.features, "example")


def test_feature_rows(features):
    columns = (
        "pm2_5",
        "pm2_5_zscore",
        "humidity_zscore",
        "pm2_5_lag1",
        "pm2_5_rate_change",
    )
    rows = to_tuples(features.orderBy("ts").select(*columns))
    mean = 2.111764705882353
    assert rows[0] == pytest.approx(
        (2.6, 0.5424876479178417, -1.8170120128775638, 0, 0), abs=1e-9
    )
    replaced_outlier = (
        mean,
        0.12144800478688755,
        0.9534420036796529,
        4.8,
        -0.5600490196078431,
    )
    assert rows[24] == pytest.approx(replaced_outlier, abs=1e-9)
    retained_after_single_pass = (
        6.1,
        3.5607838848204634,
        0.749732149521034,
        mean,
        1.8885793871866292,
    )
    assert rows[25] == pytest.approx(retained_after_single_pass, abs=1e-9)
    assert rows[33][3:] == pytest.approx((0.8, 2.375), abs=1e-9)


def test_daily_averages(features):
    assert_rows_equal(
        averages.daily_averages(features).withColumn("date", F.day("date")),
        [
            (10, 1.97, 12.03, 54.9),
            (11, 2.03, 9.83, 64.23),
            # The exact mean temperature is 7.525, but floating-point summation gives a slightly lower value.
            (12, 1.45, 7.53, 60.58),
            (24, 2.7, 10.7, 68.5),
        ],
    )


def test_max_rolling_average_comes_from_initial_single_row_window(features):
    assert_rows_equal(
        rolling.max_rolling_average(features),
        [("Station", 2.6, 2.1463)],
        tolerance=1e-4,
    )


def test_peaks(features):
    values = [row.pm2_5 for row in ranking.peaks(features).orderBy("peak_no").collect()]
    assert values == [6.1, 4.8, 3.9, 2.9, 2.9, 2.7, 2.6, 2.2, 2.2, 2.2]


def test_rising_trend_flags(features):
    flags = [
        row.increase_flag
        for row in rolling.rising_trend(features).orderBy("ts").collect()
    ]
    assert flags == [
        *(int(index in (12, 13, 17, 18, 22, 29)) for index in range(33)),
        None,
    ]


def test_category_counts(features):
    assert_rows_equal(categories.category_counts(features), [("Station", "Good", 34)])


def test_spikes_with_custom_threshold(features):
    assert categories.spikes(features).isEmpty()
    assert_rows_equal(
        categories.spikes(features, limit=4.8).drop("ts"), [("Station", 6.1, "Good")]
    )


def test_correlations(features):
    assert_rows_equal(
        correlation.correlation_matrix(features).filter("measure_a < measure_b"),
        [
            ("humidity", "pm2_5", 34, 0.310044),
            ("humidity", "temperature", 34, -0.617566),
            ("pm2_5", "temperature", 34, 0.008963),
        ],
        tolerance=1e-6,
    )


def test_error_metrics(frame):
    actual = (2.0, 1.6, 2.2, 2.111764705882353, 6.1, 3.9, 1.5)
    predicted = (2.646, 1.778, 2.436, 2.728, 3.078, 2.976, 2.896)
    metrics_df = error_metrics(
        frame(zip(actual, predicted), "pm2_5 double, prediction double")
    )
    assert_rows_equal(
        metrics_df, [("RMSE", 7, 1.3533), ("R2", 7, 0.2323)], tolerance=1e-4
    )

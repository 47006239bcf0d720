"""Tests that feature engineering shares scans of the readings without changing any output."""

import pytest

from airloom.jobs import feature_engineering
from airloom.operators import averages, cleaning
from airloom.plans.cleaning import FEATURE_ROWS_SQL, feature_engineering_job
from airloom.sources.tables import load, table_path
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, at, to_tuples
from tests.passes import track_rows_read

# Uneven hourly row counts, duplicates, null keys and values, and the last microsecond before 1970.
IRREGULAR_READINGS = [
    *[(at(0), "Alder", 1.0, 7.52, None)] * 3,
    (at(minutes=59), None, None, 7.53, None),
    *[(at(23), "", 9.0, 7.53, None)] * 2,
    (at(24), "Alder", None, -3.0, None),
    (None, "Alder", 4.0, None, None),
    (at(days=-19_783, microseconds=-1), "Alder", 2.0, 0.0, None),
]


def test_row_count_requires_no_extra_scan(spark, odd_dir):
    readings_df, rows_read = track_rows_read(load(spark, odd_dir, "readings"))
    feature_engineering.engineer_features(readings_df).features.toArrow()
    # One scan each for outlier bounds, z-score statistics, key sampling, and the feature rows.
    assert rows_read.value == 4 * len(odd_tables.READINGS)


@pytest.mark.parametrize(
    "rows", [IRREGULAR_READINGS, [(None,) * 5] * 2, []], ids=["odd", "null", "empty"]
)
def test_outlier_statistics_count_all_rows(frame, rows):
    assert cleaning.compute_outlier_spreads(frame(rows)).row_count == len(rows)


def test_features_with_duplicates_and_nulls_match_sql_across_slices(
    spark, tmp_path, thin_slices
):
    timestamped_rows = [row for row in IRREGULAR_READINGS if row[0] is not None]
    data_dir = odd_tables.write_tables(tmp_path, readings=timestamped_rows * 40)
    assert_matches_sql(
        feature_engineering_job(spark, data_dir), FEATURE_ROWS_SQL, data_dir
    )


def test_daily_and_hourly_averages_share_one_scan(
    spark, odd_dir, tmp_path, monkeypatch
):
    readings_df, rows_read = track_rows_read(load(spark, odd_dir, "readings"))
    monkeypatch.setattr(feature_engineering, "read_large_table", lambda *_: readings_df)
    feature_engineering.engineer_features(readings_df).features.toArrow()
    baseline_rows_read, rows_read.value = rows_read.value, 0
    feature_engineering.run(spark, table_path(odd_dir, "readings"), str(tmp_path))
    assert rows_read.value == baseline_rows_read + len(odd_tables.READINGS)


@pytest.mark.parametrize("average", [averages.daily_averages, averages.hourly_averages])
def test_averages_from_hourly_totals_match_direct_averages(frame, average):
    readings_df = frame(IRREGULAR_READINGS)
    actual_df = average(averages.hourly_totals(readings_df), averages.mean_of_totals)
    assert_rows_equal(actual_df, to_tuples(average(readings_df)), tolerance=0)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_written_averages_match_averages_of_cleaned_readings(
    spark, tables, tmp_path, request
):
    data_dir = request.getfixturevalue(tables)
    readings_path = table_path(data_dir, "readings")
    feature_engineering.run(spark, readings_path, str(tmp_path), file_format="parquet")
    cleaned_df = cleaning.clean(load(spark, data_dir, "readings"))
    for average in (averages.daily_averages, averages.hourly_averages):
        actual_df = spark.read.parquet(str(tmp_path / average.__name__))
        expected_df = average(cleaned_df)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, to_tuples(expected_df), tolerance=0)

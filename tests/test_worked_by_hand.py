"""Test queries on small synthetic datasets against hand-calculated results."""

import datetime

import pytest

from airloom.jobs import feature_engineering, history_consolidation
from airloom.plans import cleaning, dashboard, feed, live, stations, summaries, trends
from airloom.sources.tables import table_path
from tests.comparison import assert_rows_equal, at
from tests.odd_tables import INF, NAN, object_key, packed, write_tables

STATION_HEADER = "Date;Time;CO(GT);T;RH"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes the given rows as input tables and runs a query on them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def series(region: str | None, *points: tuple[float, float | None]) -> list[tuple]:
    """Build readings from (hour, PM2.5) pairs, with null temperature and humidity."""
    return [(at(hour), region, pm2_5, None, None) for hour, pm2_5 in points]


def make_sensor_lines(*batches: list[str]) -> list[tuple]:
    lines = [
        (batch_no, line) for batch_no, batch in enumerate(batches, 1) for line in batch
    ]
    return [
        (line_id, batch_no, batch_no, line)
        for line_id, (batch_no, line) in enumerate(lines)
    ]


def test_rolling_24_hour_window_excludes_lower_bound(ask):
    readings = series("A", (0, 10), (1, 20), (1, 30), (24, NAN), (49, None)) + series(
        None, (1, 7)
    )
    assert_rows_equal(
        ask(trends.rolling_average_24_hours, readings=readings),
        [
            ("A", at(0), 1, 10),
            ("A", at(1), 3, 20),
            ("A", at(24), 2, 25),
            ("A", at(49), 0, None),
            (None, at(1), 1, 7),
        ],
    )


def test_rising_streak_requires_three_strictly_increasing_points(ask):
    readings = series(
        "A", (0, 1), (1, 0), (1, 2), (2, NAN), (9, 3), (10, 3), (11, 4), (12, 1)
    )
    assert_rows_equal(
        ask(trends.rising_streaks, readings=readings), [("A", at(0), at(9), 3, 1, 3)]
    )


def test_spike_episode_ends_at_threshold_or_time_gap(ask):
    readings = series("A", (0, 101), (1, 150), (2, 150), (3, 100), (4, 120), (5.5, 130))
    assert_rows_equal(
        ask(trends.spike_episodes, readings=readings),
        [
            ("A", at(0), at(2), 3, 150, at(1)),
            ("A", at(4), at(4), 1, 120, at(4)),
            ("A", at(5.5), at(5.5), 1, 130, at(5.5)),
        ],
    )


def test_category_changes_include_previous_category_start_time(ask):
    readings = series(
        None, (0, 10), (1, 50), (2, 50.1), (3, INF), (4, 100), (40, 20), (40, 101)
    )
    assert_rows_equal(
        ask(trends.aqi_category_changes, readings=readings),
        [
            (None, at(2), 50.1, "Good", "Moderate", at(0)),
            (None, at(40), 101, "Moderate", "Unhealthy", at(2)),
        ],
    )


def test_reporting_gaps_ignore_rows_without_valid_measurements(ask):
    readings = [
        *series("A", (0, 1), (2, 1), (3, NAN), (4.5, 1)),
        (at(1), "A", None, None, 40.0),
    ]
    assert_rows_equal(
        ask(trends.reporting_gaps, readings=readings), [("A", at(2), at(4.5), 2.5)]
    )


def test_resampling_linearly_interpolates_missing_hours(ask):
    readings = series("A", (0.25, 5), (0.75, 15), (1, NAN), (3.5, 40), (5, None))
    assert_rows_equal(
        ask(trends.resample_hourly_series, readings=readings),
        [
            ("A", at(0), 2, 10),
            ("A", at(1), 0, 20),
            ("A", at(2), 0, 30),
            ("A", at(3), 1, 40),
        ],
    )


def test_stuck_sensor_run_requires_six_equal_points(ask):
    readings = series("A", *enumerate([7] * 3 + [None] + [7] * 3 + [8] * 5), (11, 8))
    assert_rows_equal(
        ask(trends.stuck_sensor_runs, readings=readings), [("A", at(0), at(6), 6, 7)]
    )


def test_days_with_insufficient_data_are_unrated(ask):
    days = [[50] * 18, [101] * 24, [10] * 17 + [None], [None] * 24, [NAN]]
    points = [
        point
        for day, values in enumerate(days)
        for point in enumerate(values, 24 * day)
    ]
    assert_rows_equal(
        ask(summaries.monthly_category_days, readings=series("A", *points)),
        [("A", datetime.date(2024, 3, 1), 1, 0, 1, 3, 101)],
    )


def test_station_file_report_includes_header_only_files(ask):
    valid_line = "01/03/2024;02.00.00;1,5;2;3"
    data = [
        valid_line,
        valid_line.replace("1,5", "-200"),
        valid_line.replace("01/03", "31/02"),
    ]
    files = {1: [STATION_HEADER, *data], 2: [STATION_HEADER], 3: ["Date;Time", data[0]]}
    lines = [
        (file, line_no, "A", line)
        for file in files
        for line_no, line in enumerate(files[file], 1)
    ]
    assert_rows_equal(
        ask(stations.station_file_report, station_lines=lines),
        [
            (1, 1, 0, 0, 1, 1, at(2), at(2)),
            (2, 0, 0, 0, 0, 0, None, None),
            (3, 0, 1, 0, 0, 0, None, None),
        ],
    )


def test_autocorrelation_pairs_hours_without_filling_gaps(ask):
    readings = series("A", (0, 1), (1, 2), (1.5, 4), (2, 1), (3, 3)) + series(
        "B", (0, 9), (30, 1)
    )
    unpaired_lags = [(lag, 0, None) for lag in range(4, 25)]
    assert_rows_equal(
        ask(summaries.pm25_autocorrelation, readings=readings),
        [(1, 3, -1), (2, 2, 1), (3, 1, None), *unpaired_lags],
    )


def test_chart_envelope_preserves_min_and_max_per_bucket(ask):
    readings = series(
        "A", (0, 10), (1, 200), (1, 30), (500, 100), (1000, 5), (2000, NAN)
    )
    assert_rows_equal(
        ask(dashboard.chart_series_envelope, readings=readings),
        [
            (0, at(0), at(1), 3, 1, 10, 80, 200),
            (499, at(500), at(500), 1, 0, 100, 100, 100),
            (999, at(1000), at(1000), 1, 0, 5, 5, 5),
        ],
    )


def test_cleaning_uses_per_region_statistics(ask):
    """In region B, 160 has a z-score of 3.75 (mean 10, stddev 40). Once it is replaced, stddev is 2.5."""
    readings = series("A", (0, 500), (1, None), (2, 520)) + series(
        "B", *[(0, 0)] * 15, (1, 160)
    )
    cleaned_df = ask(cleaning.clean_by_region, readings=readings + series(None, (0, 9)))
    assert_rows_equal(
        cleaned_df.select("region", "pm2_5", "pm2_5_zscore", "humidity"),
        [
            *(("A", 510 + 10 * zscore, zscore, None) for zscore in (-1, 0, 1)),
            *[("B", 0, -0.25, None)] * 15,
            ("B", 10, 3.75, None),
            (None, 9, None, None),
        ],
    )


def test_hour_of_day_profile_aggregates_across_dates(ask):
    readings = [
        *series("A", (7, 100), (31.5, 140), (8, NAN)),
        (at(55), "A", None, -2.0, INF),
    ]
    assert_rows_equal(
        ask(summaries.hour_of_day_profile, readings=readings),
        [("A", 7, 3, 120, -2, None, 0.5), ("A", 8, 1, None, None, None, None)],
    )


def test_correlation_is_null_for_constant_column(ask):
    measures = [(1, 1, 0.1), (2, 3, 0.1), (3, 2, 0.1), (4, None, 0.1), (NAN, 9, 9)]
    readings = [(at(), "A", *row) for row in measures] + series(None, (0, 1))
    assert_rows_equal(
        ask(summaries.region_weather_correlation, readings=readings),
        [("A", 3, 0.5, 4, None), (None, 0, None, 0, None)],
    )


def test_region_peaks_deduplicate_timestamps_and_break_ties_by_time(ask):
    readings = series("A", *enumerate([5] * 12), (11, 9), (11, 8)) + series("B", (0, 1))
    tied_peaks = [("A", hour + 2, at(hour), 5) for hour in range(9)]
    assert_rows_equal(
        ask(summaries.region_peak_intervals, readings=readings),
        [("A", 1, at(11), 9), *tied_peaks, ("B", 1, at(0), 1)],
    )


def test_feed_quality_distinguishes_duplicates_from_conflicts(ask):
    measurements = [
        "PM2.5,1",
        "PM2.5,1.0",
        "temperature,2",
        "temperature,3",
        "humidity,4",
    ]
    invalid_lines = [f"{at(1)},A,ozone,1", f"{at(1)},,PM2.5,", "x,A"]
    lines = [f"{at(0)},A,{measurement}" for measurement in measurements] + invalid_lines
    assert_rows_equal(
        ask(feed.feed_quality_by_region, sensor_lines=make_sensor_lines(lines)),
        [("A", 6, 1, 2, 1, 2, 1), (None, 1, 1, 0, 0, 1, 1)],
    )


def test_forecast_skill_compares_latest_run_with_persistence_baseline(ask):
    readings = series("A", (0, 10), (1, 14), (5, 18)) + series(None, (0, 3), (1, 3))
    predictions = [
        (1, 0, 99),
        (1, 1, 50),
        (2, 1, 15),
        (2, 1, 2),
        (2, 5, 17),
        (3, 5, NAN),
    ]
    forecasts = [(run, at(hour), "A", value) for run, hour, value in predictions]
    forecasts.append((1, at(1), None, 5))
    assert_rows_equal(
        ask(dashboard.forecast_skill_by_region, readings=readings, forecasts=forecasts),
        [("A", 2, 1, 4, 0.75), (None, 1, 2, 0, None)],
    )


def test_confusion_matrix_is_normalized_per_actual_category(ask):
    readings = series("A", (0, 120), (0, 10), (1, 101), (2, 50), (3, None))
    predictions = [(0, 10), (0, 150), (1, 100), (2, 50), (3, 1)]
    forecasts = [(1, at(hour), "A", value) for hour, value in predictions]
    assert_rows_equal(
        ask(
            dashboard.forecast_category_confusion,
            readings=readings,
            forecasts=forecasts,
        ),
        [
            (1, "Unhealthy", "Unhealthy", 1, 0.5),
            (1, "Unhealthy", "Moderate", 1, 0.5),
            (1, "Good", "Good", 1, 1),
        ],
    )


@pytest.mark.parametrize("start", [0, -24 * 365 * 60], ids=["now", "before 1970"])
def test_late_record_counts_only_in_open_windows(ask, start):
    def make_line(hour: float, value: int) -> str:
        return f"{at(start + hour)},A,PM2.5,{value}"

    lines = make_sensor_lines(
        [make_line(0.5, 10), make_line(1.25, 20)],
        [make_line(0.75, 60), make_line(2.25, 99)],
    )
    assert_rows_equal(
        ask(live.stream_sliding_24h_averages, sensor_lines=lines),
        [
            ("A", at(start - 23), at(start + 1), 1, 10),
            ("A", at(start - 22), at(start + 2), 3, 30),
        ],
    )


def test_silence_alert_fires_after_70_minutes_and_clears_on_new_reading(ask):
    def make_line(region: str, minutes: int, measurement: str = "humidity,1") -> str:
        return f"{at(minutes=minutes)},{region},{measurement}"

    lines = make_sensor_lines(
        [make_line("A", 0), make_line("", 0), make_line("B", 70)],
        [make_line("B", 71), make_line("", 71)],
        [make_line("A", 500, "ozone,1"), make_line("A", 500, "PM2.5,")],
        [make_line("A", 1)],
        [make_line("B", 300)],
    )
    assert_rows_equal(
        ask(live.stream_silence_alerts, sensor_lines=lines),
        [
            ("A", 2, at(0), 4),
            ("A", 5, at(minutes=1), None),
            (None, 5, at(minutes=71), None),
        ],
    )


def test_drift_report_computes_kolmogorov_smirnov_statistic(ask):
    readings = series("A", (0, 1), (0, 2), (0, 3), (0, 4), (0, NAN)) + series(
        "B", (0, 10)
    )
    lines = [
        f"{at(0)},A,PM2.5,0",
        f"{at(0)},A,PM2.5,3",
        f"{at(1)},A,PM2.5,5",
        f"{at(0)},,PM2.5,7",
    ]
    assert_rows_equal(
        ask(
            feed.feed_drift_report,
            readings=readings,
            sensor_lines=make_sensor_lines(lines),
        ),
        [
            ("all", None, "pm2_5", 5, 3, 4, 5, 4 / 5 - 1 / 3),
            ("all", None, "temperature", 0, 0, None, None, None),
            ("all", None, "humidity", 0, 0, None, None, None),
            ("region", "A", "pm2_5", 4, 2, 2.5, 4, 0.5),
            ("region", None, "pm2_5", 0, 1, None, 7, None),
        ],
    )


def test_history_consolidation_lists_sources_and_flags_conflicts(ask):
    header = "timestamp,region,PM2_5,temperature,humidity\n"
    history_df = ask(
        feed.history_consolidation_job,
        location_manifest=[("X", "1", "2024", "2024")],
        archive_objects=[
            (object_key("1", 2024, "a.csv.gz"), packed(f"{at(0)},A,PM2.5,5"))
        ],
        sensor_lines=make_sensor_lines(
            [f"{at(0)},A,PM2.5,4", f"{at(0)},A,PM2.5,5", f"{at(2)},,ozone,1"]
        ),
        reading_files=[
            (1, True, f"{header}{at(1)},A,,9,"),
            (2, False, f"{header}{at(3)},A,1,1,1"),
        ],
        readings=series("A", (0, NAN), (1, 1)),
        station_lines=[
            (1, 1, "A", STATION_HEADER),
            (1, 2, "A", "01/03/2024;01.00.00;1;2;3"),
        ],
    )
    day = at().date()
    assert_rows_equal(
        history_df,
        [
            (at(0), "A", 5, None, None, day, "archive,feed,readings", False),
            (at(1), "A", 1, 9, 3, day, "files,readings,station", True),
            (at(2), None, None, None, None, day, "feed", False),
        ],
    )


def test_feature_engineering_reads_consolidated_history(spark, odd_dir, tmp_path):
    feed_path = table_path(odd_dir, "sensor_lines")
    history_df = history_consolidation.run(spark, str(tmp_path), feed=feed_path)
    features_df = feature_engineering.run(
        spark, str(tmp_path / "history"), str(tmp_path)
    )
    assert features_df.count() == history_df.count() > 0

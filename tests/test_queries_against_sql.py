"""Tests that each query with a reference SQL implementation returns the same results."""

from operator import attrgetter

import pytest

from airloom.plans import (
    archive,
    cleaning,
    dashboard,
    feed,
    live,
    stations,
    summaries,
    trends,
)
from tests import odd_tables
from tests.comparison import assert_matches_sql, at

REFERENCE_SQL_BY_QUERY = {
    archive.manifest_prefixes: archive.MANIFEST_PREFIXES_SQL,
    stations.station_typed_rows: stations.STATION_TYPED_ROWS_SQL,
    stations.station_file_report: stations.STATION_FILE_REPORT_SQL,
    stations.station_prepare_job: stations.PREPARED_LINES_SQL,
    feed.parse_sensor_lines: feed.PARSED_LINES_SQL,
    feed.sensor_line_quarantine: feed.INVALID_LINES_SQL,
    feed.feed_quality_by_region: feed.FEED_QUALITY_SQL,
    feed.pivot_readings: feed.WIDE_READINGS_SQL,
    feed.unpivot_readings: feed.LONG_READINGS_SQL,
    feed.compact_reading_files: feed.COMPACTED_READINGS_SQL,
    feed.uncommitted_file_audit: feed.UNCOMMITTED_FILES_SQL,
    feed.merge_feed_into_readings: feed.MERGED_READINGS_SQL,
    feed.refresh_daily_averages: feed.REFRESHED_AVERAGES_SQL,
    feed.feed_drift_report: feed.FEED_DRIFT_SQL,
    cleaning.measure_statistics: cleaning.MEASURE_STATISTICS_SQL,
    cleaning.impute_mean: cleaning.FILLED_READINGS_SQL,
    cleaning.replace_outliers: cleaning.REPLACED_OUTLIERS_SQL,
    cleaning.clip_outliers: cleaning.CLIPPED_OUTLIERS_SQL,
    cleaning.zscore_measures: cleaning.ZSCORES_SQL,
    cleaning.clean_by_region: cleaning.CLEANED_BY_REGION_SQL,
    cleaning.daily_averages: cleaning.DAILY_AVERAGES_SQL,
    cleaning.hourly_averages: cleaning.HOURLY_AVERAGES_SQL,
    cleaning.lag_rate_global: cleaning.GLOBAL_LAG_SQL,
    cleaning.lag_rate_by_region: cleaning.REGION_LAG_SQL,
    cleaning.feature_engineering_job: cleaning.FEATURE_ROWS_SQL,
    trends.rolling_average_24_rows: trends.ROLLING_ROWS_SQL,
    trends.max_rolling_average: trends.MAX_ROLLING_AVERAGE_SQL,
    trends.rolling_average_24_hours: trends.ROLLING_HOURS_SQL,
    trends.rising_trend: trends.RISING_TREND_SQL,
    trends.rising_streaks: trends.RISING_STREAKS_SQL,
    trends.stuck_sensor_runs: trends.STUCK_VALUES_SQL,
    trends.spike_episodes: trends.SPIKE_EPISODES_SQL,
    trends.aqi_category_changes: trends.CATEGORY_CHANGES_SQL,
    trends.reporting_gaps: trends.REPORTING_GAPS_SQL,
    trends.resample_hourly_series: trends.HOURLY_GRID_SQL,
    trends.trend_analysis_job: trends.TREND_SUMMARY_SQL,
    trends.adhoc_sql_exploration: trends.NIGHT_DAY_COMPARISON_SQL,
    summaries.peak_intervals: summaries.PEAKS_SQL,
    summaries.region_peak_intervals: summaries.REGION_PEAKS_SQL,
    summaries.last_24_hours_ranking: summaries.LAST_DAY_RANKING_SQL,
    summaries.daily_hotspot_report: summaries.DAILY_HOTSPOTS_SQL,
    summaries.monthly_category_days: summaries.MONTHLY_DAY_COUNTS_SQL,
    summaries.aqi_category_counts: summaries.CATEGORY_COUNTS_SQL,
    summaries.aqi_category_shares: summaries.CATEGORY_SHARES_SQL,
    summaries.spike_events: summaries.SPIKES_SQL,
    summaries.hour_of_day_profile: summaries.HOUR_OF_DAY_SQL,
    summaries.correlation_matrix: summaries.CORRELATION_MATRIX_SQL,
    summaries.region_weather_correlation: summaries.WEATHER_CORRELATION_SQL,
    summaries.pm25_autocorrelation: summaries.AUTOCORRELATION_SQL,
    dashboard.dashboard_export_job: dashboard.DASHBOARD_DATA_SQL,
    dashboard.series_overlay: dashboard.SERIES_OVERLAY_SQL,
    dashboard.chart_series_envelope: dashboard.ENVELOPE_SQL,
    dashboard.prediction_export: dashboard.EXPORTED_PREDICTIONS_SQL,
    dashboard.forecast_metrics: dashboard.RUN_METRICS_SQL,
    dashboard.forecast_skill_by_region: dashboard.FORECAST_SKILL_SQL,
    dashboard.forecast_category_confusion: dashboard.CATEGORY_CONFUSION_SQL,
    live.stream_ingest_job: live.INGESTED_READINGS_SQL,
    live.stream_late_line_report: live.LATE_LINE_COUNTS_SQL,
    live.stream_file_handoff: live.FILE_LEDGER_SQL,
    live.stream_upsert_readings: live.UPSERTED_READINGS_SQL,
    live.stream_hourly_averages: live.LIVE_HOURLY_AVERAGES_SQL,
    live.stream_sliding_24h_averages: live.SLIDING_AVERAGES_SQL,
    live.stream_spike_alerts: live.SPIKE_ALERTS_SQL,
    live.stream_silence_alerts: live.SILENCE_ALERTS_SQL,
    live.stream_trend_features: live.LIVE_TRENDS_SQL,
    live.stream_region_status: live.REGION_BOARD_SQL,
    live.stream_clean_with_history: live.CLEANED_LINES_SQL,
}

SLICED_QUERIES = (
    cleaning.lag_rate_global,
    trends.rolling_average_24_rows,
    trends.rolling_average_24_hours,
    trends.rising_trend,
    trends.spike_episodes,
    trends.reporting_gaps,
)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY, ids=attrgetter("__name__"))
class TestQuery:
    def test_on_sample_tables(self, spark, query, sample_dir):
        assert_matches_sql(
            query(spark, sample_dir), REFERENCE_SQL_BY_QUERY[query], sample_dir
        )

    def test_on_edge_case_tables(self, spark, query, odd_dir, thin_slices):
        assert_matches_sql(
            query(spark, odd_dir), REFERENCE_SQL_BY_QUERY[query], odd_dir
        )

    def test_on_empty_tables(self, spark, query, empty_dir):
        assert_matches_sql(
            query(spark, empty_dir), REFERENCE_SQL_BY_QUERY[query], empty_dir
        )


@pytest.mark.parametrize("query", SLICED_QUERIES, ids=attrgetter("__name__"))
def test_sliced_query_matches_sql_with_many_duplicates(
    spark, query, tmp_path, thin_slices
):
    duplicates = [(at(20), "Dense", 120.0, 1.0, 2.0)] * (len(odd_tables.READINGS) // 2)
    data_dir = odd_tables.write_tables(
        tmp_path, readings=odd_tables.READINGS + duplicates
    )
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)

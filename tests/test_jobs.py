"""Tests for batch job outputs and rerun behavior."""

import gzip
from collections import Counter
from pathlib import Path

import pytest

from airloom.__main__ import available_jobs, main
from airloom.jobs import (
    command,
    compaction,
    dashboard_export,
    feature_engineering,
    feed_merge,
    feed_validation,
    query,
    sql_exploration,
    station_prepare,
    trend_analysis,
)
from airloom.session import session_settings
from airloom.sources.tables import table_path
from tests import odd_tables
from tests.comparison import assert_rows_equal, at, to_tuples
from tests.folders import read_csv_records, list_part_files

ROW_COUNT = len(odd_tables.READINGS)


@pytest.fixture(scope="module")
def engineered(spark, odd_dir, sample_dir, tmp_path_factory) -> Path:
    """Return the feature output directory after overwriting a prior run with edge-case readings."""
    output = tmp_path_factory.mktemp("engineered")
    for input_dir in (sample_dir, odd_dir):
        feature_engineering.run(spark, table_path(input_dir, "readings"), str(output))
    return output


def test_feature_engineering_overwrites_all_outputs(engineered):
    hours = {(ts.date(), ts.hour) for ts, *_ in odd_tables.READINGS}
    assert len(read_csv_records(engineered / "features")) == ROW_COUNT
    assert len(read_csv_records(engineered / "hourly_averages")) == len(hours)
    assert len(read_csv_records(engineered / "daily_averages")) == len(dict(hours))


def test_features_can_be_clipped_and_lagged_per_region(spark, tmp_path):
    rows = [(at(hour), "AB"[hour % 2], 10.0 + hour % 2, 1.0, 1.0) for hour in range(20)]
    tables = odd_tables.write_tables(
        tmp_path, readings=[*rows, (at(20), "A", 500.0, 1.0, 1.0)]
    )
    readings_path = table_path(tables, "readings")
    output = str(tmp_path / "out")
    features = feature_engineering.run(
        spark,
        readings_path,
        output,
        file_format="parquet",
        outliers="clip",
        lag_per_region=True,
    )
    last_row = features.orderBy("ts").collect()[-1]
    assert 300 < last_row.pm2_5 < 500 and last_row.pm2_5_lag1 == 10


def test_trend_reports_are_sorted_and_views_remain_registered(
    spark, engineered, tmp_path
):
    summary = trend_analysis.run(spark, str(engineered / "features"), str(tmp_path))
    highest_averages = read_csv_records(tmp_path / "highest_rolling_average")
    averages = [float(record["max_avg_pm25_24h"]) for record in highest_averages]
    assert (
        averages == sorted(averages, reverse=True) and len(averages) == summary.count()
    )
    peaks = read_csv_records(tmp_path / "peaks")
    assert len(peaks) == 10 and list(peaks[0]) == ["ts", "region", "pm2_5"]
    assert len(read_csv_records(tmp_path / "rising_trend")) == ROW_COUNT
    counts = read_csv_records(tmp_path / "category_counts")
    sort_keys = [
        (record["region"], record["aqi_category"])
        for record in counts
        if record["region"]
    ]
    assert sort_keys == sorted(sort_keys)
    assert sum(int(record["reading_count"]) for record in counts) == ROW_COUNT
    for view in ("air_quality", "avg_pm25_windowed"):
        assert spark.table(view).count() == ROW_COUNT


def test_dashboard_export_writes_time_ordered_rows_and_chart_data(
    spark, engineered, odd_dir, tmp_path
):
    forecasts_path = table_path(odd_dir, "forecasts")
    dashboard_export.run(
        spark, str(engineered / "features"), str(tmp_path), forecasts_path
    )
    rows = read_csv_records(tmp_path / "dashboard_data")
    timestamps = [row["ts"] for row in rows]
    assert len(timestamps) == ROW_COUNT and timestamps == sorted(timestamps)
    prediction_count = sum(bool(row["pm2_5_pred"]) for row in rows)
    series_counts = Counter(
        record["series"] for record in read_csv_records(tmp_path / "series")
    )
    assert series_counts == {
        "actual": ROW_COUNT,
        "lagged": ROW_COUNT,
        "predicted": prediction_count,
    }
    unhealthy_count = sum(row["aqi_category"] == "Unhealthy" for row in rows)
    assert len(read_csv_records(tmp_path / "spikes")) == unhealthy_count > 0
    shares = [
        float(record["share"])
        for record in read_csv_records(tmp_path / "category_shares")
    ]
    assert sum(shares) == pytest.approx(1)
    assert len(read_csv_records(tmp_path / "correlation_matrix")) == 9
    exported_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert exported_df.columns == ["ts", "region", "pm2_5", "pm2_5_pred"]


def test_large_dashboard_export_is_gzipped_with_same_content(
    spark, engineered, tmp_path
):
    feature_path = str(engineered / "features")
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    expected = dashboard_export.run(
        spark, feature_path, str(plain_dir), max_plain_rows=ROW_COUNT
    )
    actual = dashboard_export.run(
        spark, feature_path, str(gzip_dir), max_plain_rows=ROW_COUNT - 1
    )
    assert_rows_equal(actual, to_tuples(expected), tolerance=0)
    for name in ("dashboard_data", "series"):
        plain_contents = (
            path.read_bytes() for path in list_part_files(plain_dir / name)
        )
        decompressed = (
            gzip.decompress(path.read_bytes())
            for path in list_part_files(gzip_dir / name)
        )
        assert set(b"".join(decompressed).split(b"\n")) == set(
            b"".join(plain_contents).split(b"\n")
        )


def test_dashboard_export_works_without_predictions(spark, engineered, tmp_path):
    dashboard_df = dashboard_export.run(
        spark, str(engineered / "features"), str(tmp_path)
    )
    assert dashboard_df.filter("pm2_5_pred IS NULL").count() == ROW_COUNT
    assert not (tmp_path / "predictions").exists()


def test_rerun_without_predictions_clears_stale_predictions(
    spark, engineered, odd_dir, tmp_path
):
    for forecasts_path in (table_path(odd_dir, "forecasts"), None):
        dashboard_export.run(
            spark, str(engineered / "features"), str(tmp_path), forecasts_path
        )
    assert spark.read.parquet(str(tmp_path / "predictions")).isEmpty()
    assert {record["series"] for record in read_csv_records(tmp_path / "series")} == {
        "actual",
        "lagged",
    }


def test_missing_prediction_column_raises_clear_error(
    spark, engineered, odd_dir, tmp_path
):
    for forecasts_path in (
        table_path(odd_dir, "readings"),
        str(engineered / "features"),
    ):
        with pytest.raises(ValueError, match="a prediction column"):
            dashboard_export.run(
                spark, str(engineered / "features"), str(tmp_path), forecasts_path
            )


def test_missing_feature_files_raise_clear_error(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="No feature files"):
        dashboard_export.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_sql_exploration_saves_ad_hoc_query_result(spark, engineered, tmp_path):
    sql = "SELECT max(value_count) AS longest FROM avg_pm25_windowed WHERE region = 'Edge'"
    sql_exploration.run(spark, str(engineered / "features"), sql, str(tmp_path))
    assert read_csv_records(tmp_path / "result") == [{"longest": "3"}]


def test_station_exports_use_per_file_headers_across_input_splits(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines = [f"{at(hour):%d/%m/%Y;%H.%M.%S};{hour},5;2;3;;" for hour in range(200)]
    (export_dir / "long.csv").write_text(
        "\r\n".join(["Date;Time;CO(GT);T;RH;;", *lines])
    )
    (export_dir / "turned.csv").write_text(
        "RH;T;CO(GT);Time;Date\n9;8;7;01.00.00;01/03/2024\n"
    )
    (export_dir / "dry.csv").write_text("Date;Time;CO(GT);T\n01/03/2024;01.00.00;1;2\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result_df = station_prepare.run(
            spark, str(export_dir), str(tmp_path / "out"), "Alder"
        )
    assert_rows_equal(
        result_df.filter("metric = 'PM2.5'").select("ts", "region", "value"),
        [
            (at(1), "Alder", 7),
            *((at(hour), "Alder", hour + 0.5) for hour in range(200)),
        ],
    )
    rejected = read_csv_records(tmp_path / "out" / "rejected_files")
    assert [record["header"] for record in rejected] == ["Date;Time;CO(GT);T"]


def test_each_line_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    quarantine_df = feed_validation.run(
        spark, table_path(odd_dir, "sensor_lines"), str(tmp_path)
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert_rows_equal(
        quarantine_df.select("line_id").union(accepted_df.dropna().select("line_id")),
        [row[:1] for row in odd_tables.TABLES["sensor_lines"]],
    )


def test_compaction_overwrites_table_with_one_file_per_date_partition(
    spark, sample_dir, odd_dir, tmp_path
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for input_dir in (sample_dir, odd_dir):
            compaction.run(spark, table_path(input_dir, "reading_files"), str(tmp_path))
    file_counts = {
        path.name: len(list_part_files(path))
        for path in (tmp_path / "readings").glob("date=*")
    }
    assert file_counts == {"date=2024-03-01": 1, "date=2024-03-02": 1}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")), [(3, "yesterday,Alder,1,2,3")]
    )


def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path):
    lines_path = table_path(odd_dir, "sensor_lines")
    readings_path = table_path(odd_dir, "readings")
    store = feed_merge.ReadingStore(spark, str(tmp_path))
    first_run = to_tuples(
        feed_merge.run(spark, lines_path, str(tmp_path), readings_path)
    )
    averages = to_tuples(store.daily_averages())
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}

    second_run = feed_merge.run(spark, lines_path, str(tmp_path), readings_path)
    assert_rows_equal(second_run, [(*row[:-1], "unchanged") for row in first_run])
    assert_rows_equal(store.daily_averages(), averages)
    rewritten_partitions = {
        path.name for path in (tmp_path / "readings" / "version=2").glob("date=*")
    }
    affected_dates = ("1969-12-31", "1970-01-01", "2024-03-01", "2024-03-02")
    assert rewritten_partitions == {f"date={date}" for date in affected_dates} and len(
        averages
    ) > len(affected_dates)


@pytest.mark.parametrize("name", available_jobs())
def test_job_help_lists_options(name):
    assert "--show N" in command.build_parser(available_jobs()[name].run).format_help()


def test_cli_runs_named_query(spark, odd_dir, tmp_path, capsys):
    path_args = ["--tables", odd_dir, "--output", str(tmp_path)]
    main(["query", "--name", "peak_intervals", *path_args, "--show", "1"])
    assert read_csv_records(tmp_path / "peak_intervals")[0]["pm2_5"] == "999.9"
    assert "999.9" in capsys.readouterr().out


def test_unknown_query_error_lists_available_queries(spark, odd_dir):
    with pytest.raises(ValueError, match="peak_intervals"):
        query.run(spark, "peaks", odd_dir)

"""Tests for bucketed joins and sorts of large tables, and the dashboard export that uses them."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.jobs import dashboard_export
from airloom.operators import buckets
from airloom.schemas import READING_KEY_COLUMNS
from airloom.session import session_settings
from airloom.sinks import files
from tests.comparison import assert_rows_equal, at, to_tuples
from tests.folders import list_part_files
from tests.passes import track_rows_read

ROW_COUNT = 12_000
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Keys are unsorted and include duplicates and null or empty regions.
KEY_EXPRESSIONS = (
    "timestamp_seconds(id * 7919 % 2003 * 3600) AS ts",
    "array(null, '', ' Alder', 'Alder', 'Élan')[int(id % 5)] AS region",
)


@pytest.fixture
def features(spark) -> DataFrame:
    measures = ("pm2_5", "temperature", "humidity", "pm2_5_lag1")
    measure_exprs = (
        f"double(id % {131 + i}) AS {name}" for i, name in enumerate(measures)
    )
    return spark.range(0, ROW_COUNT, 1, 2).selectExpr(*KEY_EXPRESSIONS, *measure_exprs)


@pytest.fixture
def forecasts(spark) -> DataFrame:
    prediction_expr = (
        "array(double('NaN'), null, sqrt(id))[int(least(id % 11, 2))] AS prediction"
    )
    return spark.range(0, 60_000, 4, 3).selectExpr(
        "id % 3 AS run_id", *KEY_EXPRESSIONS, prediction_expr
    )


def read_data_lines(table_dir: Path) -> list[str]:
    contents = (
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in list_part_files(table_dir)
    )
    return [line for content in contents for line in content.decode().splitlines()[1:]]


def read_dashboard_keys(output_dir: Path) -> list[list[str]]:
    return [
        record[:2]
        for record in csv.reader(read_data_lines(output_dir / "dashboard_data"))
    ]


def test_large_dashboard_plans_have_no_shuffle(
    spark, features, forecasts, tmp_path, monkeypatch, capsys
):
    def explain_and_write(tables, *args):
        for name in ("dashboard_data", "series", "spikes"):
            tables[name].explain()
        files.write_tables(tables, *args)

    monkeypatch.setattr(dashboard_export, "write_tables", explain_and_write)
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        dashboard_export.export(features, forecasts, str(tmp_path), max_plain_rows=0)
    plans = capsys.readouterr().out
    assert "Exchange" not in plans and plans.count("SortMergeJoin") == 2


@pytest.mark.parametrize("supplied", ["all", "empty", "none"])
def test_large_dashboard_preserves_rows_and_sort_order(
    spark, features, forecasts, tmp_path, supplied
):
    forecasts_df = {"all": forecasts, "empty": forecasts.limit(0), "none": None}[
        supplied
    ]
    small_dir = tmp_path / "small"
    large_dir = tmp_path / "large"
    dashboard_export.export(features, forecasts_df, str(small_dir))
    dashboard_export.export(features, forecasts_df, str(large_dir), max_plain_rows=0)
    assert (
        read_dashboard_keys(large_dir) == sorted(read_dashboard_keys(small_dir))
        and len(read_dashboard_keys(large_dir)) == ROW_COUNT
    )
    for name in ("dashboard_data", "series", "spikes", "category_shares"):
        assert sorted(read_data_lines(large_dir / name)) == sorted(
            read_data_lines(small_dir / name)
        )
    if forecasts_df is not None:
        expected_df, actual_df = (
            spark.read.parquet(str(path / "predictions"))
            for path in (small_dir, large_dir)
        )
        assert (
            actual_df.count() == ROW_COUNT
            and actual_df.exceptAll(expected_df).isEmpty()
        )


def test_skewed_key_falls_back_to_unbucketed_export(
    spark, features, forecasts, tmp_path
):
    skewed_df = features.withColumns(
        {"ts": F.timestamp_seconds(F.lit(0)), "region": F.lit("Alder")}
    )
    assert (
        buckets.write_bucketed_tables([skewed_df, forecasts], READING_KEY_COLUMNS)
        is None
    )
    dashboard_export.export(skewed_df, forecasts, str(tmp_path), max_plain_rows=0)
    assert len(read_dashboard_keys(tmp_path)) == ROW_COUNT


def test_unclustered_input_writes_one_file_per_bucket(features, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 120)
    (bucketed_df,) = buckets.write_bucketed_tables([features], READING_KEY_COLUMNS)
    assert len(bucketed_df.inputFiles()) == bucketed_df.rdd.getNumPartitions() > 50
    sorted_df = buckets.sort_within_buckets(bucketed_df, READING_KEY_COLUMNS).select(
        *READING_KEY_COLUMNS
    )
    assert (
        sorted_df.collect()
        == features.select(*READING_KEY_COLUMNS).orderBy(*READING_KEY_COLUMNS).collect()
    )


@pytest.mark.parametrize("rows_per_bucket", [buckets.ROWS_PER_BUCKET, 700])
def test_tables_are_scanned_once_for_layout_and_once_for_write(
    features, forecasts, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", rows_per_bucket)
    tables, rows_read = zip(track_rows_read(features), track_rows_read(forecasts))
    assert buckets.write_bucketed_tables(tables, READING_KEY_COLUMNS)
    assert [counter.value for counter in rows_read] == [
        2 * ROW_COUNT,
        2 * forecasts.count(),
    ]


def test_single_sample_sizes_buckets_and_detects_unclustered_table(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 2000)
    monkeypatch.setattr(buckets, "_SAMPLED_KEYS_PER_BUCKET", 400)
    shuffled_tables = []
    original_distribute = buckets.Slices.distribute

    def record_and_distribute(slices, df):
        shuffled_tables.append(df.columns[-1])
        return original_distribute(slices, df)

    monkeypatch.setattr(buckets.Slices, "distribute", record_and_distribute)
    ids_df = spark.range(0, 40_000, 1, 4)
    tables = [
        ids_df.selectExpr("id AS step", "id AS ordered"),
        ids_df.selectExpr("id * 7919 % 40000 AS step", "id AS scattered"),
    ]
    for bucketed_df in buckets.write_bucketed_tables(tables, ["step"]):
        bucket_sizes = [
            size for _, size in bucketed_df.groupBy(buckets.BUCKET).count().collect()
        ]
        assert sum(bucket_sizes) == 40_000 and max(bucket_sizes) < 1500
    assert shuffled_tables == ["scattered"]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [
            (None, None),
            (None, "Alder"),
            (at(0), None),
            (at(0), ""),
            *[(at(0), "Alder")] * 2,
        ],
    ],
    ids=["empty", "odd"],
)
def test_tables_too_small_to_sample_preserve_rows_and_sort_order(frame, keys):
    rows = [(*key, float(i), None, None) for i, key in enumerate(keys)]
    (bucketed_df,) = buckets.write_bucketed_tables(
        [frame(reversed(rows))], READING_KEY_COLUMNS
    )
    sorted_df = buckets.sort_within_buckets(bucketed_df, READING_KEY_COLUMNS)
    assert_rows_equal(sorted_df, rows)
    assert [row[:2] for row in to_tuples(sorted_df)] == keys


def test_bucketing_leaves_session_config_and_catalog_unchanged(spark, features):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        original_conf = spark.conf.getAll
        original_tables = spark.catalog.listTables()
        (bucketed_df,) = buckets.write_bucketed_tables([features], READING_KEY_COLUMNS)
        assert (spark.conf.getAll, spark.catalog.listTables()) == (
            original_conf,
            original_tables,
        )
    assert bucketed_df.select(F.current_timezone()).first()[0] == "America/Lima"

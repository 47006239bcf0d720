"""Tests that the drift report bounds the data per task and is exact under any partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from airloom.operators import drift
from airloom.operators.slicing import SLICE, Slices
from airloom.plans import feed
from airloom.storage import materialize
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, at, to_tuples


@pytest.fixture
def readings(spark):
    """Return readings with distinct values, skewed so that one region has half the rows."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "string(if(id % 2 = 0, 0, id % 50)) AS region",
        "sqrt(id) AS pm2_5",
        "-sqrt(id) AS temperature",
        "id / 7 AS humidity",
    )


def test_sort_task_size_is_bounded(readings, monkeypatch):
    slice_sizes = []
    original_distribute = Slices.distribute

    def measure_and_distribute(slices, df):
        slice_sizes.extend(
            size for _, size in slices.locate(df).groupBy(SLICE).count().collect()
        )
        return original_distribute(slices, df)

    monkeypatch.setattr(Slices, "distribute", measure_and_distribute)
    monkeypatch.setattr(drift, "COUNTS_PER_SLICE", 1000)
    drift.drift_report(readings, readings)
    assert sum(slice_sizes) == 24_000 and max(slice_sizes) < 1500


def test_value_count_task_size_is_bounded(spark, readings, monkeypatch):
    history_df = materialize(readings, "history")
    max_task_sizes = {}
    expected = to_tuples(drift.drift_report(history_df, readings))
    original_conf = spark.conf.getAll

    def get_max_group_size(df, key):
        return df.groupBy(key).count().agg(F.max("count")).first()[0]

    def materialize_and_measure(df, label):
        materialized_df = materialize(df, label)
        if label == "value-counts":
            max_task_sizes["read"] = 3 * get_max_group_size(
                history_df, F.spark_partition_id()
            )
            max_task_sizes["merged"] = get_max_group_size(
                materialized_df, F.input_file_name()
            )
        return materialized_df

    monkeypatch.setattr(drift, "materialize", materialize_and_measure)
    monkeypatch.setattr(drift, "COUNTS_PER_SLICE", 1000)
    assert_rows_equal(drift.drift_report(history_df, readings), expected)
    assert max_task_sizes["read"] < 1500 and max_task_sizes["merged"] < 1500
    assert spark.conf.getAll == original_conf


def test_running_counts_are_partially_aggregated_before_shuffle(readings, capsys):
    drift.drift_report(readings, readings).explain()
    plan_above_window = capsys.readouterr().out.partition("+- Window")[0]
    assert "partial_max" in plan_above_window.rpartition("Exchange")[2]


def test_edge_case_drift_matches_sql_when_groups_span_slices(
    spark, tmp_path, monkeypatch
):
    regions = [None, "", "Alder", "Alder", "Alder", "Retired", "Élan"]
    values = [
        None,
        math.nan,
        math.inf,
        -0.0,
        0.0,
        *(step / 4 for step in range(-20, 76)),
    ]
    rows = [(at(n), regions[n % 7], values[n % 101], 7.0, None) for n in range(600)]
    # Synthetic feed lines, some with unparseable values.
    lines = [
        f"{at(n)},{region},{metric},{values[n * 3 % 80]}"
        for n in range(40)
        for region in ("", "Alder", "Alder", "New")
        for metric in ("PM2.5", "temperature", "humidity")
    ]
    data_dir = odd_tables.write_tables(
        tmp_path,
        readings=rows + rows[:200],
        sensor_lines=[(line_id, 1, 1, line) for line_id, line in enumerate(lines)],
    )
    monkeypatch.setattr(drift, "COUNTS_PER_SLICE", 25)
    assert_matches_sql(
        feed.feed_drift_report(spark, data_dir), feed.FEED_DRIFT_SQL, data_dir
    )

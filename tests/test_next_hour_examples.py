"""Tests for next-hour labelling of large tables, checked against the small-table plan."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.forecasting import next_hour
from tests.comparison import to_tuples


@pytest.fixture(scope="module")
def readings(spark):
    """Two weeks around the epoch, with gaps, duplicate hours, missing values and a null region."""
    return spark.range(0, 3_000, 1, 3).selectExpr(
        "timestamp_micros(xxhash64(id) % 600000000000) AS ts",
        "element_at(array('Alder', 'alder', '', NULL), int(id % 4) + 1) AS region",
        "if(id % 11 = 0, double('NaN'), id % 97) AS pm2_5",
        "if(id % 5 = 0, NULL, double(id % 31)) AS temperature",
        "double(id % 89) AS humidity",
    )


def count_shuffles(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_large_table_plan_produces_same_labels_with_one_shuffle(readings, monkeypatch):
    size_col = F.count("*").alias("size")
    expected_df = next_hour.build_labelled_points(readings, size_col)
    monkeypatch.setattr(next_hour, "FEW_READINGS", 0)
    actual_df = next_hour.build_labelled_points(readings, size_col)
    assert count_shuffles(actual_df) == 1 and actual_df.dtypes == expected_df.dtypes
    assert sorted(to_tuples(actual_df), key=repr) == sorted(
        to_tuples(expected_df), key=repr
    )


def test_dense_region_is_partially_aggregated_before_shuffle(spark):
    measure_exprs = ("1D AS pm2_5", "2D AS temperature", "3D AS humidity")
    key_exprs = ("timestamp_millis(3 * id) AS ts", "'Alder' AS region")
    examples_df = next_hour.examples(
        spark.range(3_000_000).selectExpr(*key_exprs, *measure_exprs)
    )
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in plan.rpartition("Exchange")[2]
    assert examples_df.count() == 2

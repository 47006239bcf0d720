"""Tests that sketch estimates and the hash-based train/test split stay within error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airloom.forecasting.splits import split_by_key
from airloom.operators import averages
from airloom.sources.tables import load
from tests.comparison import assert_rows_equal, to_tuples


@pytest.fixture(scope="module")
def readings(spark, odd_dir):
    """Return edge-case readings plus a long series and too many regions for an exact sketch."""
    synthetic_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(1700000000 + id * 4) AS ts",
        "if(id % 2 = 0, 'Long', string(id % 9001)) AS region",
        "pmod(xxhash64(id), 11000) / 100D AS pm2_5",
    )
    return load(spark, odd_dir, "readings").unionByName(
        synthetic_df, allowMissingColumns=True
    )


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(readings):
    values_by_region = defaultdict(list)
    for region, value in to_tuples(readings.select("region", "pm2_5")):
        if value is not None and math.isfinite(value):
            values_by_region[region].append(value)
    actual_rows = to_tuples(averages.approximate_percentiles(readings))
    assert len(actual_rows) == len(values_by_region)
    for region, count, *estimates in actual_rows:
        values = sorted(values_by_region[region])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(averages.PERCENTILES.values(), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_region_counts_are_within_tolerance_and_zero_without_matches(readings):
    readings_by_date = defaultdict(list)
    for ts, region, value in to_tuples(readings.select("ts", "region", "pm2_5")):
        for date in (ts.date(), None):
            readings_by_date[date].append((region, value))
    actual_rows = to_tuples(averages.approximate_region_counts(readings))
    assert len(actual_rows) == len(readings_by_date)
    for date, count, *estimates in actual_rows:
        reporting_regions = {region for region, _ in readings_by_date[date]} - {None}
        unhealthy_regions = {
            region
            for region, value in readings_by_date[date]
            if 100 < (value or 0) < math.inf
        }
        assert count == len(readings_by_date[date])
        assert estimates == pytest.approx(
            [len(reporting_regions), len(unhealthy_regions - {None})], rel=0.05
        )


def test_region_counts_return_one_row_of_zeros_for_empty_input(frame):
    assert_rows_equal(averages.approximate_region_counts(frame([])), [(None, 0, 0, 0)])


def test_split_holds_out_20_percent_of_each_region_and_day(readings):
    split_df = split_by_key(readings.select("ts", "region").distinct())
    for group_key in (F.lit(True), F.col("region"), F.to_date("ts")):
        fractions_df = split_df.groupBy(group_key).agg(
            F.count("*"), F.avg(F.col("is_test").cast("int"))
        )
        assert all(
            abs(fraction - 0.2) <= 3 / math.sqrt(n)
            for _, n, fraction in to_tuples(fractions_df)
        )


def test_split_assignment_depends_only_on_key(readings):
    modified_df = (
        readings.filter("pm2_5 > 30").withColumn("pm2_5", F.lit(1.0)).repartition(3)
    )
    assignments_df = split_by_key(readings).union(split_by_key(modified_df))
    per_key_df = assignments_df.groupBy("ts", "region").agg(
        F.count_distinct("is_test").alias("marks")
    )
    assert per_key_df.filter("marks <> 1").isEmpty()

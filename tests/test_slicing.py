"""Tests that sliced windows match standard windows and produce balanced partitions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.operators import slicing
from airloom.operators.ranking import rank_regions
from airloom.operators.slicing import ROWS_PER_SLICE_SETTING, with_window_columns
from airloom.session import session_settings
from airloom.sources.tables import create_small_dataframe
from tests.comparison import assert_rows_equal, to_tuples

ROW_STRATEGY = st.tuples(
    st.sampled_from([None, "", "a", "～", "\U00020bb7"]),
    st.integers(-5, 20),
    st.sampled_from([None, -1.5, 0.0, 0.1, 1e300]),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(ROW_STRATEGY, min_size=60, max_size=150),
    st.integers(0, 3),
    st.integers(0, 2),
)
def test_sliced_windows_match_standard_windows(spark, rows, preceding, following):
    def build_columns(window: WindowSpec) -> dict:
        neighbours = F.collect_list(F.struct("step", "value"))
        return {
            "seen": neighbours.over(window.rowsBetween(-preceding, following)).cast(
                "string"
            )
        }

    df = create_small_dataframe(spark, rows, "series string, step int, value double")
    expected_df = df.withColumns(
        build_columns(Window.partitionBy("series").orderBy("step", "value"))
    )
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: "5"}):
        sliced_df = with_window_columns(
            df, ["series"], ["step", "value"], build_columns, preceding, following
        )
    assert_rows_equal(sliced_df, to_tuples(expected_df))


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("series", "step"),
    [
        pytest.param("0", "id", id="one series"),
        pytest.param("if(id % 3 = 0, 0, id % 500)", "id", id="a hot series"),
        pytest.param(
            "if(id % 3 = 0, 0, id % 500)", "if(id % 3 = 0, 0, id)", id="a hot key"
        ),
    ],
)
def test_partitions_are_balanced_for_skewed_input(spark, series, step):
    df = spark.range(48_000).selectExpr(f"{series} AS series", f"{step} AS step")
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: "3000"}):
        sliced_df = with_window_columns(
            df,
            ["series"],
            ["step"],
            lambda window: {"last": F.lag("step").over(window)},
            1,
        )
    assert max_partition_fraction(sliced_df) < 1.5 / 16


def test_slice_size_stays_bounded_when_sample_exceeds_driver_limit(spark, monkeypatch):
    monkeypatch.setattr(slicing, "SAMPLE_KEYS_AT_ONCE", 100)
    df = spark.range(60_000).selectExpr("id AS step")
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: "1000"}):
        sliced_df = with_window_columns(
            df,
            [],
            ["step"],
            lambda window: {"first": F.lag("step", 23).over(window)},
            23,
        )
    assert max_partition_fraction(sliced_df) < 1.5 / 60
    assert sliced_df.filter("first = step - 23").count() == 60_000 - 23


def test_rank_regions_handles_ties_across_slices(spark, thin_slices):
    scores_df = spark.range(600).selectExpr(
        "id % 2 AS period",
        "string(id) AS region",
        "if(id % 5 < 3, 7, id % 17) AS score",
    )
    expected_rank = F.rank().over(Window.partitionBy("period").orderBy(F.desc("score")))
    assert_rows_equal(
        rank_regions(scores_df, "period", F.col("score"), "rank"),
        to_tuples(scores_df.withColumn("rank", expected_rank)),
    )

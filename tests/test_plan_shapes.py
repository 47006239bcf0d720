"""Tests for physical plan properties that affect performance at scale."""

import re
from operator import attrgetter

import pytest

from airloom.operators.cleaning import clean_by_region
from airloom.operators.predictions import with_prediction
from airloom.operators.runs import find_stuck_values
from airloom.plans import cleaning, dashboard, feed, summaries, trends
from airloom.session import session_settings
from airloom.sources.stations import typed_rows
from tests.comparison import at

EXPECTED_SHUFFLE_COUNTS = {
    feed.parse_sensor_lines: 0,
    feed.unpivot_readings: 0,
    cleaning.replace_outliers: 0,
    cleaning.zscore_measures: 0,
    summaries.spike_events: 0,
    summaries.peak_intervals: 0,
    feed.pivot_readings: 1,
    cleaning.hourly_averages: 1,
    cleaning.lag_rate_global: 1,
    trends.rolling_average_24_rows: 1,
    trends.rising_trend: 1,
    trends.reporting_gaps: 1,
    trends.rising_streaks: 2,
    summaries.region_peak_intervals: 2,
    dashboard.chart_series_envelope: 1,
}

# These settings make a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8kb",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS, ids=attrgetter("__name__"))
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(plan_of, query):
    plan = plan_of(query)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLE_COUNTS[query]
    )
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_stuck_value_runs_are_aggregated_without_extra_sort(frame, capsys):
    readings_df = frame((at(hour), "Alder", 1.0, 2.0, 3.0) for hour in range(99))
    find_stuck_values(readings_df).explain("formatted")
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", capsys.readouterr().out, re.MULTILINE
    )
    assert operators[:3] == ["Exchange", "Sort", "Exchange"]


def test_spike_events_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(summaries.spike_events)
    assert re.search(r"PushedFilters: .*GreaterThan\(pm2_5,100.0\)", plan)
    assert "ReadSchema: struct<ts:timestamp,region:string,pm2_5:double>" in plan


def test_region_peaks_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(summaries.region_peak_intervals)
    )


def test_timestamp_filter_does_not_duplicate_line_parsing(plan_of):
    assert plan_of(feed.pivot_readings).count("split(") == 1


@pytest.mark.parametrize(
    "joined",
    [
        pytest.param(clean_by_region, id="a hot region"),
        pytest.param(lambda df: with_prediction(df, df), id="a hot reading"),
        pytest.param(typed_rows, id="a hot export"),
    ],
)
def test_joins_split_skewed_partitions_when_broadcast_is_disabled(
    spark, capsys, joined
):
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 2 = 0, 0, id % 3000) AS file_id",
        "int(id) AS line_no",
        "if(id = 1, 'Date;Time;CO(GT);T;RH', md5(string(id))) AS line",
        "timestamp_seconds(file_id) AS ts",
        "string(file_id) AS region",
        "1L AS run_id",
        *(
            f"sqrt(id) AS {name}"
            for name in ("pm2_5", "temperature", "humidity", "prediction")
        ),
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result_df = joined(skewed_df)
        result_df.toArrow()
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out

"""Gaps-and-islands analysis of PM2.5 per region: streaks, spike episodes and category changes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.clock import hours_between
from airloom.functions.measures import aqi_category, is_spike
from airloom.operators.series import sliced_points
from airloom.operators.slicing import IS_OWN

# Run attributes that are merged across partial runs with max(), unlike the summed point count.
_RUN_ATTRIBUTES = (
    "end_ts",
    "start_pm2_5",
    "end_pm2_5",
    "next_ts",
    "next_pm2_5",
    "peak",
)


class Point(NamedTuple):
    ts: Column
    pm2_5: Column


RunPredicate = Callable[[Point, Point], Column]


def find_runs(
    readings: DataFrame,
    is_same_run: RunPredicate,
    min_points: int = 1,
    where: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run whose adjacent points all satisfy ``is_same_run(prev, curr)``.

    Each row has the run's ``region``, ``start_ts``, ``end_ts``, ``point_count``, ``start_pm2_5``
    and ``end_pm2_5``, its ``peak_pm2_5`` with the earliest ``peak_ts``, and the following point as
    ``next_ts`` and ``next_pm2_5``. ``where`` filters runs and must be constant within each run.

    Runs are aggregated per slice first, so they can be arbitrarily long. Only partial runs at
    slice boundaries are merged by region, and there are at most two of those per slice.
    """
    start_ts = F.col("start_ts")
    has_min_points = F.col("point_count") >= min_points
    is_complete = start_ts.isNotNull() & F.col("end_pm2_5").isNotNull()
    merge_window = Window.partitionBy("region", "whole_start").orderBy("end_ts")
    return (
        _find_partial_runs(
            readings, is_same_run, F.lit(True) if where is None else where
        )
        .filter(has_min_points | ~is_complete)
        .withColumn("whole_start", F.when(is_complete, start_ts))
        .withColumn("start_ts", F.max(start_ts).over(merge_window))
        .groupBy("region", "whole_start", "start_ts")
        .agg(
            F.sum("point_count").alias("point_count"),
            *(F.max(name).alias(name) for name in _RUN_ATTRIBUTES)
        )
        .filter(has_min_points)
        .withColumns(
            {
                "peak_pm2_5": F.col("peak.pm2_5"),
                "peak_ts": F.timestamp_micros(-F.col("peak.age")),
            }
        )
        .drop("whole_start", "peak")
    )


def _find_partial_runs(
    readings: DataFrame, is_same_run: RunPredicate, where: Column
) -> DataFrame:
    """Return one row per run and slice. Start or end values that lie in another slice are null.

    Running aggregates accumulate on each partial run's last point, reusing the slice's sort order.
    A groupBy would sort all the slice's points a second time, with much wider rows.
    """
    points_df, window = sliced_points(readings, before=1, after=1)
    point = Point(*map(F.col, Point._fields))
    prev_point = Point(*(F.lag(column).over(window) for column in point))
    next_point = Point(*(F.lead(column).over(window) for column in point))
    flagged_df = points_df.withColumns(
        {
            "starts": prev_point.ts.isNull() | ~is_same_run(prev_point, point),
            "ends": next_point.ts.isNull() | ~is_same_run(point, next_point),
            "next_ts": next_point.ts,
            "next_pm2_5": next_point.pm2_5,
        }
    )
    is_run_start = F.col("starts")
    is_run_end = F.col("ends")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start_point = F.when(is_run_start, F.struct("ts", "pm2_5", "place"))
    peak_key = F.struct(F.col("first.ts"), "pm2_5", (-F.unix_micros("ts")).alias("age"))
    return (
        flagged_df.filter(F.col(IS_OWN) & where)
        .withColumns(
            {
                "place": F.count("*").over(running_window),
                "is_last": F.lead(is_run_start, default=True).over(window),
            }
        )
        .withColumn("first", F.max(start_point).over(running_window))
        .withColumn("peak", F.max(peak_key).over(running_window))
        .filter("is_last")
        .select(
            "region",
            F.col("first.ts").alias("start_ts"),
            (F.col("place") - F.coalesce("first.place", F.lit(1)) + 1).alias(
                "point_count"
            ),
            point.ts.alias("end_ts"),
            F.col("first.pm2_5").alias("start_pm2_5"),
            F.when(is_run_end, point.pm2_5).alias("end_pm2_5"),
            F.when(is_run_end, F.col("next_ts")).alias("next_ts"),
            F.when(is_run_end, F.col("next_pm2_5")).alias("next_pm2_5"),
            F.struct("peak.pm2_5", "peak.age").alias("peak"),
        )
    )


def find_rising_streaks(readings: DataFrame, min_points: int = 3) -> DataFrame:
    """Find runs of strictly increasing PM2.5 values."""
    streaks_df = find_runs(
        readings, lambda prev, curr: prev.pm2_5 < curr.pm2_5, min_points
    )
    return streaks_df.select(
        "region", "start_ts", "end_ts", "point_count", "start_pm2_5", "end_pm2_5"
    )


def find_stuck_values(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of identical values. Real PM2.5 levels vary, so these suggest a stuck sensor."""
    runs_df = find_runs(
        readings, lambda prev, curr: prev.pm2_5 == curr.pm2_5, min_points
    )
    stuck_value = F.col("start_pm2_5").alias("pm2_5")
    return runs_df.select("region", "start_ts", "end_ts", "point_count", stuck_value)


def find_spike_episodes(readings: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """Find runs of spikes. A non-spike value or a gap over ``max_gap_hours`` ends an episode."""

    def is_same_episode(prev: Point, curr: Point) -> Column:
        is_within_max_gap = hours_between(prev.ts, curr.ts) <= max_gap_hours
        return is_spike(prev.pm2_5) & is_spike(curr.pm2_5) & is_within_max_gap

    episodes_df = find_runs(readings, is_same_episode, where=is_spike(F.col("pm2_5")))
    return episodes_df.select(
        "region", "start_ts", "end_ts", "point_count", "peak_pm2_5", "peak_ts"
    )


def find_category_changes(readings: DataFrame) -> DataFrame:
    """Find each region's AQI category transitions, with the previous category's start time."""
    runs_df = find_runs(
        readings,
        lambda prev, curr: aqi_category(prev.pm2_5) == aqi_category(curr.pm2_5),
    )
    return runs_df.filter(F.col("next_ts").isNotNull()).select(
        "region",
        F.col("next_ts").alias("ts"),
        F.col("next_pm2_5").alias("pm2_5"),
        aqi_category(F.col("end_pm2_5")).alias("from_category"),
        aqi_category(F.col("next_pm2_5")).alias("to_category"),
        F.col("start_ts").alias("from_since"),
    )

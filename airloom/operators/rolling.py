"""Rolling PM2.5 averages and rising trends within each region."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.functions.clock import DAY_MICROS, epoch_day, micros_of_day
from airloom.functions.measures import is_strictly_increasing
from airloom.operators.series import pm25_rows
from airloom.operators.slicing import Slices, with_window_columns

FRAME_ROWS = 24
TREND_COLUMNS = ("ts", "region", "pm2_5_prev", "pm2_5", "pm2_5_next", "increase_flag")


def _with_region_window_columns(
    readings: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    return with_window_columns(
        pm25_rows(readings), ["region"], ["ts", "pm2_5"], build_columns, before, after
    )


def _frame_columns(window: WindowSpec, frame_rows: int) -> dict[str, Column]:
    frame = window.rowsBetween(1 - frame_rows, Window.currentRow)
    return {
        "avg_pm25_24h": F.avg("pm2_5").over(frame),
        "value_count": F.count("pm2_5").over(frame),
    }


def _trend_columns(window: WindowSpec) -> dict[str, Column]:
    prev_value = F.lag("pm2_5").over(window)
    next_value = F.lead("pm2_5").over(window)
    increase_flag = is_strictly_increasing(prev_value, F.col("pm2_5"), next_value).cast(
        "int"
    )
    return {
        "pm2_5_prev": prev_value,
        "pm2_5_next": next_value,
        "increase_flag": increase_flag,
    }


def rolling_average(readings: DataFrame, frame_rows: int = FRAME_ROWS) -> DataFrame:
    """Compute the rolling PM2.5 mean and value count over the last ``frame_rows`` rows per region.

    Rows with missing values count towards the frame size. Partial frames at the start of a
    region's series are included.
    """
    return _with_region_window_columns(
        readings,
        lambda window: _frame_columns(window, frame_rows),
        before=frame_rows - 1,
    )


def max_rolling_average(readings: DataFrame, frame_rows: int = FRAME_ROWS) -> DataFrame:
    """Return each region's maximum rolling average, over all frames and over full frames only."""
    rolling_avg = F.col("avg_pm25_24h")
    full_frame_avg = F.when(F.col("value_count") == frame_rows, rolling_avg)
    return (
        rolling_average(readings, frame_rows)
        .groupBy("region")
        .agg(
            F.max(rolling_avg).alias("max_avg_pm25_24h"),
            F.max(full_frame_avg).alias("max_full_avg_pm25_24h"),
        )
    )


def rising_trend(readings: DataFrame) -> DataFrame:
    """Flag readings where the previous, current and next values are strictly increasing.

    The flag is 1, 0, or null if a missing value makes the result unknown.
    """
    return _with_region_window_columns(
        readings, _trend_columns, before=1, after=1
    ).select(*TREND_COLUMNS)


def rolling_average_and_trend(readings: DataFrame) -> DataFrame:
    """Compute the ``rolling_average`` and ``rising_trend`` columns with one shuffle and sort."""
    return _with_region_window_columns(
        readings,
        lambda window: _frame_columns(window, FRAME_ROWS) | _trend_columns(window),
        before=FRAME_ROWS - 1,
        after=1,
    )


def _explode_to_day_buckets(df: DataFrame) -> DataFrame:
    """Emit each row twice: for its own ``day`` and, with ``is_today`` false, for the next day."""
    exploded_df = df.withColumn("is_today", F.explode(F.lit([True, False])))
    day = epoch_day("ts") + (~F.col("is_today")).cast("int")
    return exploded_df.withColumns({"day": day, "time": micros_of_day("ts")}).drop("ts")


def rolling_day_average(readings: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 mean and value count for each region and timestamp.

    Spark recomputes a sliding range frame for every row, which is quadratic for a dense region.
    Instead, the frame is split into today up to the current time of day and yesterday after it.
    Each reading is assigned to its own day bucket and the next, so both parts become running sums.
    Nothing is subtracted, so an extreme outlier causes no precision loss after leaving the frame.
    """
    stat_exprs = {
        "sum": F.col("pm2_5"),
        "count": F.col("pm2_5").isNotNull().cast("long"),
    }
    stats_df = pm25_rows(readings).withColumns(stat_exprs).drop("pm2_5")
    bucketed_df = _explode_to_day_buckets(stats_df)
    slices = Slices(bucketed_df, ["region", "day"], ["time"])
    if slices.is_crowded:
        stats_df = stats_df.groupBy("ts", "region").agg(
            *(F.sum(stat).alias(stat) for stat in stat_exprs)
        )

    is_today = F.col("is_today")
    today_exprs = {
        f"today_{stat}": F.when(is_today, F.col(stat)) for stat in stat_exprs
    }
    yesterday_exprs = {
        f"yesterday_{stat}": F.when(~is_today, F.col(stat)) for stat in stat_exprs
    }
    running_window = slices.partition.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = running_window.orderBy("time", "is_today")
    desc_window = running_window.orderBy(F.desc("time"), F.desc("is_today"))
    next_time = F.lead("time").over(slices.partition.orderBy("time", "is_today"))
    slice_sums_df = (
        slices.distribute(_explode_to_day_buckets(stats_df))
        .withColumns(
            {
                name: F.sum(expr).over(desc_window)
                for name, expr in yesterday_exprs.items()
            }
        )
        .filter(is_today)
        .withColumns(
            {name: F.sum(expr).over(asc_window) for name, expr in today_exprs.items()}
        )
        .withColumn("is_last_copy", ~next_time.eqNullSafe(F.col("time")))
        .filter("is_last_copy")
    )
    sums_df = slices.with_outside_sums(
        slice_sums_df,
        bucketed_df,
        ["region", "day"],
        earlier={f"outside_{name}": expr for name, expr in today_exprs.items()},
        later={f"outside_{name}": expr for name, expr in yesterday_exprs.items()},
    )

    def combine_sums(stat: str) -> Column:
        partial_cols = (f"today_{stat}", f"yesterday_{stat}")
        return sum(
            F.coalesce(name, F.lit(0)) + F.col(f"outside_{name}")
            for name in partial_cols
        )

    return sums_df.select(
        "region",
        F.timestamp_micros(F.col("day") * DAY_MICROS + F.col("time")).alias("ts"),
        combine_sums("count").alias("value_count"),
        F.try_divide(combine_sums("sum"), combine_sums("count")).alias("avg_pm25_24h"),
    )

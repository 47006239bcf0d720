"""Time series queries on PM2.5 by region."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import sql_exploration, trend_analysis
from airloom.operators import rolling, runs, series
from airloom.plans.cleaning import store_features
from airloom.plans.common_sql import (
    CLEANED_CTE,
    FEATURES_CTE,
    HOURLY_MEANS_CTE,
    POINTS_CTE,
    STORED_CTE,
    category_sql,
)
from airloom.sources.tables import load
from airloom.storage import create_scratch_dir

_SERIES_WINDOW = "PARTITION BY region ORDER BY ts, pm2_5 NULLS FIRST"
_ROLLING_WINDOW = f"{_SERIES_WINDOW} ROWS 23 PRECEDING"


def _runs_sql(continue_condition: str) -> str:
    """Build the gaps-and-islands CTE ``runs``, which starts a new run unless the condition holds."""
    return f"""{POINTS_CTE}, runs AS (
    SELECT *, sum(CASE WHEN {continue_condition} THEN 0 ELSE 1 END)
        OVER (PARTITION BY region ORDER BY ts) AS run
    FROM points)"""


def rolling_average_24_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its region's 24-row rolling average of PM2.5."""
    return rolling.rolling_average(load(spark, data_dir, "readings")).drop(
        "value_count"
    )


ROLLING_ROWS_SQL = f"""
WITH {STORED_CTE} SELECT ts, region, pm2_5, avg(pm2_5) OVER ({_ROLLING_WINDOW}) AS avg_pm25_24h FROM stored
"""


def max_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's maximum 24-row PM2.5 average, with and without partial window frames."""
    return rolling.max_rolling_average(load(spark, data_dir, "readings"))


MAX_ROLLING_AVERAGE_SQL = f"""
WITH {STORED_CTE},
frames AS (
    SELECT region, avg(pm2_5) OVER ({_ROLLING_WINDOW}) AS mean, count(pm2_5) OVER ({_ROLLING_WINDOW}) AS size
    FROM stored)
SELECT region, max(mean) AS max_avg_pm25_24h,
    max(mean) FILTER (WHERE size = 24) AS max_full_avg_pm25_24h
FROM frames GROUP BY region
"""


def rolling_average_24_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average PM2.5 over a trailing 24-hour range window for each region and timestamp."""
    return rolling.rolling_day_average(load(spark, data_dir, "readings"))


ROLLING_HOURS_SQL = f"""
WITH {STORED_CTE}
SELECT DISTINCT ON (region, ts) region, ts,
    count(pm2_5) OVER frame AS value_count, avg(pm2_5) OVER frame AS avg_pm25_24h
FROM stored
WINDOW frame AS (PARTITION BY region ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
"""


def rising_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its region's previous and next PM2.5, flagged if strictly increasing."""
    return rolling.rising_trend(load(spark, data_dir, "readings"))


RISING_TREND_SQL = f"""
WITH {STORED_CTE}
SELECT ts, region, lag(pm2_5) OVER ({_SERIES_WINDOW}) AS pm2_5_prev, pm2_5,
    lead(pm2_5) OVER ({_SERIES_WINDOW}) AS pm2_5_next,
    CAST(pm2_5_prev < pm2_5 AND pm2_5 < pm2_5_next AS INTEGER) AS increase_flag
FROM stored
"""


def rising_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more points where a region's PM2.5 is strictly increasing."""
    return runs.find_rising_streaks(load(spark, data_dir, "readings"))


RISING_STREAKS_SQL = f"""
WITH {_runs_sql("previous < pm2_5")}
SELECT region, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS point_count,
    min(pm2_5) AS start_pm2_5, max(pm2_5) AS end_pm2_5
FROM runs GROUP BY region, run HAVING count(*) >= 3
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more points where a region's PM2.5 is constant."""
    return runs.find_stuck_values(load(spark, data_dir, "readings"))


STUCK_VALUES_SQL = f"""
WITH {_runs_sql("previous = pm2_5")}
SELECT region, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS point_count, min(pm2_5) AS pm2_5
FROM runs GROUP BY region, run HAVING count(*) >= 6
"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive spikes into pollution episodes with a start, end and peak."""
    return runs.find_spike_episodes(load(spark, data_dir, "readings"))


SPIKE_EPISODES_SQL = f"""
WITH {_runs_sql("previous > 100 AND ts <= previous_ts + INTERVAL 1 HOUR")}
SELECT region, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS point_count,
    max(pm2_5) AS peak_pm2_5, first(ts ORDER BY pm2_5 DESC, ts) AS peak_ts
FROM runs WHERE pm2_5 > 100 GROUP BY region, run
"""


def aqi_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's AQI category transitions, for raising and clearing alerts."""
    return runs.find_category_changes(load(spark, data_dir, "readings"))


CATEGORY_CHANGES_SQL = f"""
WITH {POINTS_CTE}
SELECT region, ts, pm2_5, {category_sql("previous")} AS from_category,
    {category_sql("pm2_5")} AS to_category,
    lag(ts) OVER (PARTITION BY region ORDER BY ts) AS from_since
FROM points WHERE from_category <> to_category QUALIFY from_since IS NOT NULL
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that break the hourly frequency assumed by lags and row-based windows."""
    return series.find_reporting_gaps(load(spark, data_dir, "readings"))


REPORTING_GAPS_SQL = f"""
WITH {STORED_CTE}
SELECT region, lag(ts) OVER (PARTITION BY region ORDER BY ts) AS gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM stored WHERE coalesce(pm2_5, temperature, humidity) IS NOT NULL QUALIFY gap_hours > 1
"""


def resample_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each region's PM2.5 to hourly frequency, interpolating missing hours."""
    return series.resample_hourly(load(spark, data_dir, "readings"))


HOURLY_GRID_SQL = f"""
WITH {HOURLY_MEANS_CTE},
grid AS (
    SELECT region,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_means GROUP BY region),
known AS (
    SELECT g.*, h.value_count, h.pm2_5 AS y, epoch(h.hour_start) AS x
    FROM grid g LEFT JOIN hourly_means h
        ON h.hour_start = g.hour_start AND h.region IS NOT DISTINCT FROM g.region),
between_known AS (
    SELECT *,
        last_value(x IGNORE NULLS) OVER back AS x0, last_value(y IGNORE NULLS) OVER back AS y0,
        last_value(x IGNORE NULLS) OVER ahead AS x1, last_value(y IGNORE NULLS) OVER ahead AS y1
    FROM known
    WINDOW back AS (PARTITION BY region ORDER BY hour_start),
        ahead AS (PARTITION BY region ORDER BY hour_start DESC))
SELECT region, hour_start, coalesce(value_count, 0) AS value_count,
    coalesce(y, y0 + (y1 - y0) * (epoch(hour_start) - x0) / (x1 - x0)) AS pm2_5
FROM between_known
"""


def trend_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four trend reports and return one summary row per region."""
    features_path = store_features(spark, data_dir)
    output_dir = create_scratch_dir(spark, "reports")
    return trend_analysis.run(spark, features_path, output_dir, input_format="parquet")


TREND_SUMMARY_SQL = f"""
WITH {CLEANED_CTE},
marked AS (
    SELECT region, pm2_5, avg(pm2_5) OVER ({_ROLLING_WINDOW}) AS mean,
        row_number() OVER (ORDER BY pm2_5 DESC NULLS LAST, ts, region NULLS FIRST) AS place,
        lag(pm2_5) OVER ({_SERIES_WINDOW}) < pm2_5 AND pm2_5 < lead(pm2_5) OVER ({_SERIES_WINDOW}) AS rising
    FROM cleaned)
SELECT region, max(mean) AS max_avg_pm25_24h,
    count(pm2_5) FILTER (WHERE place <= 10) AS peak_count,
    count(*) FILTER (WHERE rising) AS rising_count,
    count(*) FILTER (WHERE pm2_5 <= 50) AS good_count,
    count(*) FILTER (WHERE pm2_5 > 50 AND pm2_5 <= 100) AS moderate_count,
    count(*) FILTER (WHERE pm2_5 > 100) AS unhealthy_count,
    count(*) FILTER (WHERE pm2_5 IS NULL) AS unknown_count
FROM marked GROUP BY region
"""

# Sample ad hoc query over both views: compare night and day PM2.5 per region, and count the
# full window frames whose average exceeds the Good threshold.
NIGHT_DAY_COMPARISON_QUERY = """
SELECT levels.region, night_pm2_5, day_pm2_5, full_frames, polluted_frames
FROM (
    SELECT region,
        avg(pm2_5) FILTER (WHERE hour NOT BETWEEN 6 AND 21) AS night_pm2_5,
        avg(pm2_5) FILTER (WHERE hour BETWEEN 6 AND 21) AS day_pm2_5
    FROM air_quality GROUP BY region) AS levels
JOIN (
    SELECT region,
        count(*) FILTER (WHERE value_count = 24) AS full_frames,
        count(*) FILTER (WHERE value_count = 24 AND avg_pm25_24h > 50.000001) AS polluted_frames
    FROM avg_pm25_windowed GROUP BY region) AS frames
ON levels.region IS NOT DISTINCT FROM frames.region
"""


def adhoc_sql_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sample query against the SQL views, which stay registered for further queries."""
    features_path = store_features(spark, data_dir)
    return sql_exploration.run(
        spark, features_path, NIGHT_DAY_COMPARISON_QUERY, input_format="parquet"
    )


NIGHT_DAY_COMPARISON_SQL = f"""
WITH {FEATURES_CTE},
air_quality AS (SELECT * FROM features),
avg_pm25_windowed AS (
    SELECT region, avg(pm2_5) OVER ({_ROLLING_WINDOW}) AS avg_pm25_24h,
        count(pm2_5) OVER ({_ROLLING_WINDOW}) AS value_count
    FROM features)
{NIGHT_DAY_COMPARISON_QUERY}
"""

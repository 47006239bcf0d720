"""Streaming queries that replay the stored feed one delivery at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting import next_hour
from airloom.forecasting.forest import save_model
from airloom.plans.cleaning import MEASURE_STATISTICS_SQL
from airloom.plans.common_sql import (
    FEED_CTE,
    MAX_PER_METRIC,
    HOUR_START,
    LAG_AND_RATE,
    METRIC_NAMES,
    category_sql,
    trim_sql,
    two_decimals_sql,
)
from airloom.schemas import METRIC_TO_COLUMN
from airloom.sources.tables import load
from airloom.storage import create_scratch_dir
from airloom.streaming import alerts, regions, scoring, upserts
from airloom.streaming.cleaning import clean_with_history
from airloom.streaming.handoff import ingest_and_archive_files
from airloom.streaming.ingest import ingest
from airloom.streaming.late_lines import late_line_report
from airloom.streaming.replay import replay, restore_files
from airloom.streaming.silence import silence_alerts

_PRIOR_DELIVERIES_WINDOW = (
    "ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_WATERMARK = f"max(ts) OVER ({_PRIOR_DELIVERIES_WINDOW}) - INTERVAL 10 MINUTE"
_PM25_FEED_CTE = f"""{FEED_CTE}, pm25_feed AS (
    SELECT delivery, ts, region, value AS pm2_5 FROM feed
    WHERE metric = 'PM2.5' AND ts IS NOT NULL AND value IS NOT NULL)"""


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with a 10-minute watermark and return the finalised wide-format readings."""
    return replay(load(spark, data_dir, "sensor_lines"), ingest)


INGESTED_READINGS_SQL = f"""
WITH {FEED_CTE}, marked AS (SELECT *, {_WATERMARK} AS watermark FROM feed)
SELECT ts, region, {MAX_PER_METRIC} FROM marked
WHERE (watermark IS NULL OR ts > watermark)
    AND ts <= (SELECT max(ts) FROM feed) - INTERVAL 10 MINUTE
GROUP BY ts, region
"""


def stream_late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, on-time and null-timestamp lines per delivery; keep late lines for backfill."""
    return replay(load(spark, data_dir, "sensor_lines"), late_line_report)


LATE_LINE_COUNTS_SQL = f"""
WITH {FEED_CTE}, marked AS (SELECT *, {_WATERMARK} AS watermark FROM feed)
SELECT delivery, watermark, count(*) AS line_count, count(*) - count(ts) AS untimed_count,
    count(*) FILTER (WHERE ts <= watermark) AS late_count,
    count(ts) - late_count AS on_time_count
FROM marked GROUP BY delivery, watermark
"""


def stream_file_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed file once, archive it and return the ledger of processed files."""
    scratch_dir = create_scratch_dir(spark, "handoff")
    restore_files(load(spark, data_dir, "sensor_lines"), f"{scratch_dir}/pending")
    stream = ingest_and_archive_files(
        spark, f"{scratch_dir}/pending", f"{scratch_dir}/processed", scratch_dir
    )
    stream.catch_up()
    file_no = F.regexp_extract("source_file", r"/file_no=(-?\d+)/[^/]+$", 1).cast(
        "long"
    )
    return (
        stream.result()
        .groupBy(file_no.alias("file_no"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("untimed_count").alias("untimed_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


FILE_LEDGER_SQL = f"""
WITH {FEED_CTE}
SELECT file_no, count(*) AS line_count, count(*) - count(ts) AS untimed_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM feed WHERE {trim_sql("line")} <> '' GROUP BY file_no
"""


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert wide-format readings so late lines can fill missing values or replace lower ones."""
    return replay(load(spark, data_dir, "sensor_lines"), upserts.upsert_readings)


UPSERTED_READINGS_SQL = f"""
WITH {FEED_CTE}
SELECT ts, region, {MAX_PER_METRIC}, count(*) AS line_count
FROM feed WHERE ts IS NOT NULL GROUP BY ts, region
"""


def stream_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each region's hourly averages of the three metrics from the feed."""
    return replay(load(spark, data_dir, "sensor_lines"), upserts.hourly_averages)


_METRIC_MEANS = ", ".join(
    two_decimals_sql(f"avg(value) FILTER (WHERE metric = '{metric}')")
    + f" AS hourly_{measure}"
    for metric, measure in METRIC_TO_COLUMN.items()
)
LIVE_HOURLY_AVERAGES_SQL = f"""
WITH {FEED_CTE}
SELECT region, {HOUR_START} AS hour_start, count(*) AS value_count, {_METRIC_MEANS}
FROM feed WHERE metric IN {METRIC_NAMES} AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY region, hour_start
"""


def stream_sliding_24h_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 per region for closed 24-hour windows that slide hourly."""
    return replay(load(spark, data_dir, "sensor_lines"), alerts.sliding_day_averages)


SLIDING_AVERAGES_SQL = f"""
WITH {_PM25_FEED_CTE},
marked AS (SELECT *, {_WATERMARK} AS watermark FROM pm25_feed),
periods AS (SELECT *, {HOUR_START} + to_hours(unnest(range(1, 25))) AS window_end FROM marked)
SELECT region, window_end - INTERVAL 24 HOUR AS window_start, window_end,
    count(*) AS value_count, avg(pm2_5) AS avg_pm25_24h
FROM periods
WHERE (watermark IS NULL OR window_end > watermark)
    AND window_end <= (SELECT max(ts) FROM pm25_feed) - INTERVAL 10 MINUTE
GROUP BY region, window_end
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per PM2.5 spike, deduplicating redelivered lines."""
    return replay(load(spark, data_dir, "sensor_lines"), alerts.spike_alerts)


SPIKE_ALERTS_SQL = f"""
WITH {_PM25_FEED_CTE} SELECT DISTINCT ts, region, pm2_5 FROM pm25_feed WHERE pm2_5 > 100
"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region inactivity alerts with the deliveries that raised and cleared them."""
    return replay(load(spark, data_dir, "sensor_lines"), silence_alerts)


SILENCE_ALERTS_SQL = f"""
WITH {FEED_CTE},
used AS (
    SELECT delivery, region, max(ts) AS ts FROM feed
    WHERE metric IN {METRIC_NAMES} AND ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
states AS (
    SELECT now.delivery, region, max(ts) AS last_ts,
        last_ts < max(last_ts) OVER (PARTITION BY now.delivery) - INTERVAL 70 MINUTE AS silent
    FROM (SELECT DISTINCT delivery FROM feed) now JOIN used ON used.delivery <= now.delivery
    GROUP BY now.delivery, region)
SELECT region, delivery AS raised_after, last_ts,
    min(delivery) FILTER (WHERE NOT silent)
        OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cleared_after
FROM states WINDOW series AS (PARTITION BY region ORDER BY delivery)
QUALIFY silent AND NOT lag(silent, 1, false) OVER series
"""


def stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 lag, rate of change and a rising-trend flag per region as the feed arrives."""
    return replay(load(spark, data_dir, "sensor_lines"), regions.trend_features)


LIVE_TRENDS_SQL = f"""
WITH {_PM25_FEED_CTE},
accepted AS (
    SELECT ts, region, max(pm2_5) AS pm2_5 FROM pm25_feed GROUP BY delivery, ts, region
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY region {_PRIOR_DELIVERIES_WINDOW}), true))
SELECT *, {LAG_AND_RATE},
    coalesce(lag(pm2_5, 2) OVER series < pm2_5_lag1 AND pm2_5_lag1 < pm2_5, false) AS is_rising
FROM accepted WINDOW series AS (PARTITION BY region ORDER BY ts)
"""


def stream_region_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's latest PM2.5, AQI category and 24-point moving average."""
    return replay(load(spark, data_dir, "sensor_lines"), regions.region_status)


REGION_BOARD_SQL = f"""
WITH {_PM25_FEED_CTE},
recent AS (
    SELECT region, ts, max(pm2_5) AS value FROM pm25_feed GROUP BY region, ts
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY ts DESC) <= 24)
SELECT region, max(ts) AS last_ts, arg_max(value, ts) AS pm2_5,
    {category_sql("pm2_5")} AS aqi_category,
    CAST(count(*) AS INTEGER) AS point_count, avg(value) AS avg_pm25_24h
FROM recent GROUP BY region
"""


def stream_clean_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and standardise streaming values using statistics from the stored readings."""
    build_stream = partial(
        clean_with_history, history=load(spark, data_dir, "readings")
    )
    return replay(load(spark, data_dir, "sensor_lines"), build_stream)


CLEANED_LINES_SQL = f"""
WITH {FEED_CTE}
SELECT line_id, ts, region, metric,
    CASE WHEN value IS NULL OR value NOT BETWEEN lower_bound AND upper_bound THEN mean
        ELSE value END AS clean_value,
    CASE WHEN value IS NULL THEN 'filled'
        WHEN value NOT BETWEEN lower_bound AND upper_bound THEN 'replaced'
        ELSE 'kept' END AS treatment,
    CASE WHEN clean_stddev >= 1e-9 THEN (clean_value - clean_mean) / clean_stddev END AS zscore
FROM feed JOIN ({MEASURE_STATISTICS_SQL}) ON measure = replace(metric, 'PM2.5', 'pm2_5')
WHERE ts IS NOT NULL AND metric IN {METRIC_NAMES}
"""


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour for each finalised streaming reading using a saved random forest."""
    model_path = f"{create_scratch_dir(spark, 'next-hour')}/model"
    examples = next_hour.materialize_examples(load(spark, data_dir, "readings"))
    train_df, _ = next_hour.split_chronologically(examples)
    save_model(next_hour.fit(train_df), model_path)
    build_stream = partial(scoring.forecast_scoring, model_path=model_path)
    return replay(load(spark, data_dir, "sensor_lines"), build_stream)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's forecast error, active model and whether drift triggered retraining."""
    history = load(spark, data_dir, "readings")
    return replay(
        load(spark, data_dir, "sensor_lines"),
        lambda lines, work_dir: scoring.ModelRefresh(history, work_dir).stream(lines),
    )

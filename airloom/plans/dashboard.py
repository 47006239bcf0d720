"""Queries for dashboard data and the accuracy of stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import dashboard_export, forecast_accuracy
from airloom.jobs import prediction_export as prediction_export_job
from airloom.operators import charts, predictions
from airloom.plans.cleaning import store_features
from airloom.plans.common_sql import FEATURES_CTE, POINTS_CTE, category_sql
from airloom.sources.tables import load, table_path
from airloom.storage import create_scratch_dir

_JOIN_CONDITION = "a.ts = b.ts AND a.region IS NOT DISTINCT FROM b.region"

_LATEST_PREDICTIONS_CTE = """newest AS (
    SELECT ts, region, first(prediction ORDER BY run_id DESC, prediction DESC) AS pm2_5_pred
    FROM forecasts WHERE isfinite(prediction) GROUP BY ts, region)"""

_PAIRS_CTE = f"""{POINTS_CTE}, pairs AS (
    SELECT run_id, pm2_5, max(prediction) AS prediction
    FROM points a JOIN forecasts b ON {_JOIN_CONDITION}
    WHERE isfinite(prediction) GROUP BY run_id, a.ts, a.region, pm2_5)"""


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "readings"), load(spark, data_dir, "forecasts")


def _table_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "readings"), table_path(data_dir, "forecasts")


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export feature rows with their AQI category and latest prediction for the dashboard."""
    return dashboard_export.run(
        spark,
        store_features(spark, data_dir),
        create_scratch_dir(spark, "dashboard"),
        forecasts=table_path(data_dir, "forecasts"),
        input_format="parquet",
    )


DASHBOARD_DATA_SQL = f"""
WITH {FEATURES_CTE}, {_LATEST_PREDICTIONS_CTE}
SELECT a.*, {category_sql("pm2_5")} AS aqi_category, pm2_5_pred
FROM features a LEFT JOIN newest b ON {_JOIN_CONDITION}
"""


def series_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, lagged and predicted PM2.5 per region as long-format chart series."""
    return charts.build_series_overlay(*_load_tables(spark, data_dir))


SERIES_OVERLAY_SQL = f"""
WITH {POINTS_CTE}, {_LATEST_PREDICTIONS_CTE}
SELECT region, ts, 'actual' AS series, pm2_5 AS value FROM points
UNION ALL SELECT region, ts, 'lagged', previous FROM points WHERE previous IS NOT NULL
UNION ALL SELECT a.region, a.ts, 'predicted', pm2_5_pred FROM points a JOIN newest b ON {_JOIN_CONDITION}
"""


def chart_series_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample PM2.5 values to at most 1,000 time buckets, preserving spikes."""
    return charts.downsample_min_max(load(spark, data_dir, "readings"))


ENVELOPE_SQL = """
WITH timed AS (
    SELECT ts, pm2_5, CAST(epoch_us(ts) - min(epoch_us(ts)) OVER () AS HUGEINT) AS elapsed
    FROM readings WHERE isfinite(pm2_5))
SELECT CAST(1000 * elapsed // (SELECT max(elapsed) + 1 FROM timed) AS INTEGER) AS slot,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS value_count,
    count(*) FILTER (WHERE pm2_5 > 100) AS spike_count,
    min(pm2_5) AS min_pm2_5, avg(pm2_5) AS avg_pm2_5, max(pm2_5) AS max_pm2_5
FROM timed GROUP BY 1
"""


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest predictions joined with the measured values."""
    return prediction_export_job.run(
        spark, *_table_paths(data_dir), create_scratch_dir(spark, "export")
    )


EXPORTED_PREDICTIONS_SQL = f"""
WITH {POINTS_CTE}, {_LATEST_PREDICTIONS_CTE}
SELECT a.ts, a.region, pm2_5, pm2_5_pred FROM newest a LEFT JOIN points b ON {_JOIN_CONDITION}
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the RMSE and R2 of each model run."""
    return forecast_accuracy.run(
        spark, *_table_paths(data_dir), create_scratch_dir(spark, "accuracy")
    )


RUN_METRICS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT run_id, 'RMSE' AS metric, count(*) AS pair_count,
    sqrt(avg(pow(pm2_5 - prediction, 2))) AS value
FROM pairs GROUP BY run_id
UNION ALL
SELECT run_id, 'R2', count(*),
    CASE WHEN min(pm2_5) < max(pm2_5) THEN 1 - avg(pow(pm2_5 - prediction, 2)) / var_pop(pm2_5) END
FROM pairs GROUP BY run_id
"""


def forecast_skill_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's latest predictions with a persistence (previous reading) baseline."""
    return predictions.skill_by_region(*_load_tables(spark, data_dir))


FORECAST_SKILL_SQL = f"""
WITH {POINTS_CTE}, {_LATEST_PREDICTIONS_CTE}
SELECT a.region, count(*) AS pair_count,
    sqrt(avg(pow(pm2_5 - pm2_5_pred, 2))) AS rmse_forecast,
    sqrt(avg(pow(pm2_5 - previous, 2))) AS rmse_baseline,
    1 - rmse_forecast / nullif(rmse_baseline, 0) AS skill
FROM points a JOIN newest b ON {_JOIN_CONDITION} WHERE previous IS NOT NULL GROUP BY a.region
"""


def forecast_category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted AQI categories for each model run."""
    return predictions.category_confusion(*_load_tables(spark, data_dir))


CATEGORY_CONFUSION_SQL = f"""
WITH {_PAIRS_CTE},
cells AS (
    SELECT run_id, {category_sql("pm2_5")} AS actual_category,
        {category_sql("prediction")} AS predicted_category, count(*) AS pair_count
    FROM pairs GROUP BY ALL)
SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY run_id, actual_category) AS share
FROM cells
"""

"""Join stored predictions with actuals and evaluate forecast accuracy.

Both sides are deduplicated on the join key first, so duplicates never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from airloom.functions.measures import aqi_category, is_finite
from airloom.functions.statistics import r_squared, rmse
from airloom.operators.joins import join_null_safe
from airloom.operators.series import pm25_values, points_with_previous
from airloom.schemas import READING_KEY_COLUMNS

# ``place`` wraps the region in a struct, where nulls compare equal. Unlike a null-safe join, a
# plain equi-join on it can reuse the partitioning from the preceding aggregation.
_JOIN_KEYS = ["ts", "place"]


def _with_region_key(df: DataFrame) -> DataFrame:
    return df.withColumn("place", F.struct("region"))


def _group_finite_predictions(forecasts: DataFrame, *by: str) -> GroupedData:
    return _with_region_key(forecasts.filter(is_finite(F.col("prediction")))).groupBy(
        *_JOIN_KEYS, *by
    )


def _get_latest_predictions(forecasts: DataFrame, *by: str) -> DataFrame:
    """Return the latest run's maximum finite prediction for each key as ``pm2_5_pred``."""
    latest_prediction = F.max(F.struct("run_id", "prediction"))["prediction"]
    return _group_finite_predictions(forecasts, *by).agg(
        latest_prediction.alias("pm2_5_pred")
    )


def _get_actuals(readings: DataFrame) -> DataFrame:
    return (
        _with_region_key(pm25_values(readings))
        .groupBy(*_JOIN_KEYS)
        .agg(F.max("pm2_5").alias("pm2_5"))
    )


def with_prediction(
    df: DataFrame, forecasts: DataFrame, bucket_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``pm2_5_pred``, which is null for unmatched rows. No rows are added or removed.

    ``df`` may contain any number of duplicates of a key. The null-safe join gets a dedicated
    shuffle on both sides, which lets Spark split the resulting skewed partitions.
    There is no shuffle if both sides are bucketed by ``bucket_cols``, which derive from the key.
    """
    latest_df = _get_latest_predictions(forecasts, *bucket_cols).select(
        "ts", "place.region", *bucket_cols, "pm2_5_pred"
    )
    return join_null_safe(df, latest_df, READING_KEY_COLUMNS, "left", bucket_cols)


def predictions_with_actuals(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the latest predictions with their actuals, which are null for future timestamps."""
    joined_df = _get_latest_predictions(forecasts).join(
        _get_actuals(readings), _JOIN_KEYS, "left"
    )
    return joined_df.select("ts", "place.region", "pm2_5", "pm2_5_pred")


def _join_runs_with_actuals(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each run's maximum finite prediction per timestamp and region with the actual value."""
    max_prediction = F.max("prediction").alias("prediction")
    return (
        _group_finite_predictions(forecasts, "run_id")
        .agg(max_prediction)
        .join(_get_actuals(readings), _JOIN_KEYS)
    )


def error_metrics(pairs_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RMSE and R2 of ``prediction`` against ``pm2_5``, one row per group and metric."""
    column_pair = F.col("pm2_5"), F.col("prediction")
    scores_df = pairs_df.groupBy(*by).agg(
        F.count("*").alias("pair_count"),
        rmse(*column_pair).alias("rmse"),
        r_squared(*column_pair).alias("r2"),
    )
    metrics = F.stack(F.lit(2), F.lit("RMSE"), "rmse", F.lit("R2"), "r2").alias(
        "metric", "value"
    )
    return scores_df.select(*by, "pair_count", metrics).select(
        *by, "metric", "pair_count", "value"
    )


def run_metrics(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute RMSE and R2 for each model run."""
    return error_metrics(_join_runs_with_actuals(readings, forecasts), by=["run_id"])


def category_confusion(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute each run's AQI confusion matrix, with counts and shares per actual category."""
    grouped = _join_runs_with_actuals(readings, forecasts).groupBy(
        "run_id",
        aqi_category(F.col("pm2_5")).alias("actual_category"),
        aqi_category(F.col("prediction")).alias("predicted_category"),
    )
    category_total = F.sum("pair_count").over(
        Window.partitionBy("run_id", "actual_category")
    )
    counts_df = grouped.agg(F.count("*").alias("pair_count"))
    return counts_df.withColumn("share", F.col("pair_count") / category_total)


def skill_by_region(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the latest predictions' skill score against a persistence baseline, per region."""
    actual = F.col("pm2_5")
    return (
        with_prediction(points_with_previous(readings), forecasts)
        .filter(F.col("previous").isNotNull() & F.col("pm2_5_pred").isNotNull())
        .groupBy("region")
        .agg(
            F.count("*").alias("pair_count"),
            rmse(actual, F.col("pm2_5_pred")).alias("rmse_forecast"),
            rmse(actual, F.col("previous")).alias("rmse_baseline"),
        )
        .withColumn("skill", 1 - F.try_divide("rmse_forecast", "rmse_baseline"))
    )

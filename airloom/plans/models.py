"""Queries that train and evaluate PM2.5 models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting import forest, leakage, linear, next_hour, tuning
from airloom.forecasting.splits import split_by_key
from airloom.functions.measures import finite_measure_columns
from airloom.jobs import (
    dashboard_export,
    forecast_training,
    model_scoring,
    next_hour_training,
)
from airloom.jobs import day_ahead_forecast as day_ahead_job
from airloom.plans.cleaning import store_features
from airloom.sources.tables import load, read_features, table_path
from airloom.storage import create_scratch_dir


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_features(spark, store_features(spark, data_dir), "parquet")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a pseudorandom 20% of readings to the test set, reproducibly on any cluster."""
    return split_by_key(
        load(spark, data_dir, "readings").withColumns(finite_measure_columns())
    )


def forecast_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a random forest; return feature rows with held-out predictions and metrics."""
    features_path = store_features(spark, data_dir)
    output_dir = create_scratch_dir(spark, "training")
    return forecast_training.run(
        spark, features_path, output_dir, input_format="parquet"
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validation error per random forest size to weigh accuracy against cost."""
    return tuning.build_grid_report(
        spark, tuning.cross_validate(_features(spark, data_dir))
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all feature rows with a saved and reloaded random forest."""
    features_path = store_features(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "scoring")
    model = forest.fit_forest(read_features(spark, features_path, "parquet"))
    forest.save_model(model, f"{scratch_dir}/model")
    return model_scoring.run(
        spark, features_path, f"{scratch_dir}/model", scratch_dir, "parquet"
    )


def prediction_handoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export dashboard data from both the training and scoring outputs and union the results."""
    features_path = store_features(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "stages")
    single_point_grid = tuning.TuningGrid(num_trees=[50], max_depth=[10])
    forecast_training.run(
        spark,
        features_path,
        f"{scratch_dir}/training",
        "parquet",
        grid=single_point_grid,
    )
    model_scoring.run(
        spark,
        features_path,
        f"{scratch_dir}/training/model",
        f"{scratch_dir}/scoring",
        "parquet",
    )

    def export_dashboard(stage: str) -> DataFrame:
        predictions_path = f"{scratch_dir}/{stage}/predictions"
        output_dir = f"{scratch_dir}/{stage}-dashboard"
        return dashboard_export.run(
            spark, features_path, output_dir, predictions_path, "parquet"
        ).select(
            F.lit(stage).alias("source"),
            "ts",
            "region",
            "pm2_5",
            "aqi_category",
            "pm2_5_pred",
        )

    return export_dashboard("training").union(export_dashboard("scoring"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances, which show lag and rate of change together leak the label."""
    return forest.feature_importance(
        spark, forest.fit_forest(_features(spark, data_dir))
    )


def forest_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out errors with and without rate of change to quantify target leakage."""
    return leakage.compare_feature_sets(_features(spark, data_dir))


def forest_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the first 80% of the period; make next-hour forecasts for the rest."""
    readings_path = table_path(data_dir, "readings")
    return next_hour_training.run(
        spark, readings_path, create_scratch_dir(spark, "next-hour")
    )


def forest_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining over the last three weeks against simple baselines."""
    return next_hour.run_weekly_backtest(load(spark, data_dir, "readings"))


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's PM2.5 and category for the 24 hours after its latest complete hour."""
    output_dir = create_scratch_dir(spark, "day-ahead")
    return day_ahead_job.run(spark, table_path(data_dir, "readings"), output_dir)


def region_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-hour linear model per region as an interpretable baseline for the forest."""
    return linear.fit_region_linear_models(load(spark, data_dir, "readings"))

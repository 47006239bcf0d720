"""Evaluate each model run's stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import main
from airloom.operators.predictions import run_metrics
from airloom.sinks.files import overwrite_and_read_back
from airloom.sources.tables import read_table


def run(spark: SparkSession, readings: str, forecasts: str, output: str) -> DataFrame:
    """Overwrite the CSV table OUTPUT/metrics with the RMSE and R2 of each run in FORECASTS."""
    metrics_df = run_metrics(
        read_table(spark, readings, schemas.READINGS_SCHEMA),
        read_table(spark, forecasts, schemas.FORECASTS_SCHEMA),
    )
    return overwrite_and_read_back(metrics_df, f"{output}/metrics", "csv")


if __name__ == "__main__":
    main(run)

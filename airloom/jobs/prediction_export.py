"""Export stored predictions joined with the actual values."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import main
from airloom.operators.predictions import predictions_with_actuals
from airloom.sinks.files import overwrite_and_read_back
from airloom.sources.tables import read_table


def run(spark: SparkSession, readings: str, forecasts: str, output: str) -> DataFrame:
    """Overwrite OUTPUT/predictions (Parquet) with the latest prediction per timestamp and region."""
    predictions_df = predictions_with_actuals(
        read_table(spark, readings, schemas.READINGS_SCHEMA),
        read_table(spark, forecasts, schemas.FORECASTS_SCHEMA),
    )
    return overwrite_and_read_back(predictions_df, f"{output}/predictions")


if __name__ == "__main__":
    main(run)

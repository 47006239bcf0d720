"""Forecast the next 24 hours for each region."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.forecasting import next_hour
from airloom.forecasting.day_ahead import forecast_hours
from airloom.forecasting.forest import InvalidTrainingDataError
from airloom.jobs.command import FileFormat, main
from airloom.sinks.files import overwrite_and_read_back
from airloom.sources.tables import read_table, create_small_dataframe
from airloom.storage import materialize

FORECASTS_SCHEMA = "region string, horizon int, target_ts timestamp, prediction double, aqi_category string"


def run(
    spark: SparkSession,
    readings: str,
    output: str,
    input_format: FileFormat = "parquet",
    hours: int = 24,
) -> DataFrame:
    """Fit the next-hour model on all readings and overwrite the Parquet table OUTPUT/forecasts.

    The table has one row per region and hourly horizon, and is empty without usable training data.
    """
    readings_df = read_table(spark, readings, schemas.READINGS_SCHEMA, input_format)
    points_df = materialize(next_hour.build_labelled_points(readings_df), "points")
    try:
        model = next_hour.fit(points_df.dropna(subset=next_hour.LABEL))
    except InvalidTrainingDataError:
        forecasts_df = create_small_dataframe(spark, [], FORECASTS_SCHEMA)
    else:
        forecasts_df = forecast_hours(model, points_df, hours)
    return overwrite_and_read_back(forecasts_df, f"{output}/forecasts")


if __name__ == "__main__":
    main(run)

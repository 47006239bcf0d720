"""Train the next-hour random forest and evaluate it on a chronological holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import schemas
from airloom.forecasting import next_hour
from airloom.forecasting.forest import InvalidTrainingDataError, predict, save_model
from airloom.jobs.command import FileFormat, main
from airloom.operators.predictions import error_metrics
from airloom.session import run_concurrently
from airloom.sinks.files import overwrite_and_read_back, write_table
from airloom.sources.tables import read_table, create_small_dataframe

FORECASTS_SCHEMA = "region string, target_ts timestamp, last_pm2_5 double, pm2_5 double, prediction double"


def run(
    spark: SparkSession,
    readings: str,
    output: str,
    input_format: FileFormat = "parquet",
) -> DataFrame:
    """Train on the first 80% of the time range and return forecasts for the rest.

    Writes the model, forecasts and metrics (RMSE, R2) to OUTPUT. If no region has two consecutive
    complete hours, writes nothing and returns an empty DataFrame.
    """
    readings_df = read_table(spark, readings, schemas.READINGS_SCHEMA, input_format)
    train_df, test_df = next_hour.split_chronologically(
        next_hour.materialize_examples(readings_df)
    )
    try:
        model = next_hour.fit(train_df)
    except InvalidTrainingDataError:
        return create_small_dataframe(spark, [], FORECASTS_SCHEMA)

    scored_df = predict(model, test_df).select(
        "region",
        "target_ts",
        F.col("pm2_5").alias("last_pm2_5"),
        F.col(next_hour.LABEL).alias("pm2_5"),
        "prediction",
    )
    write_tasks = [
        lambda: overwrite_and_read_back(scored_df, f"{output}/forecasts"),
        lambda: save_model(model, f"{output}/model"),
    ]
    forecasts_df, _ = run_concurrently(spark, write_tasks)
    write_table(
        error_metrics(forecasts_df).select("metric", "value"),
        f"{output}/metrics",
        "csv",
    )
    return forecasts_df


if __name__ == "__main__":
    main(run)

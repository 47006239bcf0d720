"""Recursive day-ahead forecasts that feed each hourly prediction back into the next-hour model.

Weather is held constant and the model uses only binned features, so each step depends only on the
PM2.5 bin and the hour. All transitions are scored once per combination of weather bins. Each
region's forecast is then looked up in that table, which avoids scoring the forest 24 times.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.forecasting.forest import get_bucketizer, add_model_predictions
from airloom.forecasting.next_hour import FEATURES
from airloom.functions.clock import add_hours
from airloom.functions.measures import aqi_category
from airloom.storage import materialize

_WEATHER_BIN_COLUMNS = ["temperature_bin", "humidity_bin"]


def forecast_hours(
    model: PipelineModel, hourly_df: DataFrame, hours: int = 24
) -> DataFrame:
    """Forecast each region hour by hour from its latest ``aggregate_hourly_points`` record."""
    latest_record = F.max(F.struct("hour_start", *FEATURES)).alias("newest")
    latest_df = (
        hourly_df.groupBy("region").agg(latest_record).select("region", "newest.*")
    )
    initial_df = materialize(get_bucketizer(model).transform(latest_df), "starts")

    def append_step(acc: Column, hour_offset: Column) -> Column:
        pm2_5_bin = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["next_bin"], "pm2_5_bin"
        )
        step_index = pm2_5_bin.cast("int") * 24 + (F.col("hour") + hour_offset) % 24
        return F.concat(acc, F.slice("steps", step_index + 1, 1))

    forecast = F.aggregate(
        F.sequence(F.lit(0), F.lit(hours - 1)), F.slice("steps", 1, 0), append_step
    )
    predictions = F.posexplode(forecast["prediction"]).alias("position", "prediction")
    horizon = F.col("position") + 1
    # Small enough to broadcast: at most 32 x 32 weather bin combinations, each with 32 x 24 steps.
    return (
        initial_df.join(
            F.broadcast(_build_transition_table(model, initial_df)),
            _WEATHER_BIN_COLUMNS,
        )
        .select("region", "hour_start", predictions)
        .select(
            "region",
            horizon.alias("horizon"),
            add_hours("hour_start", horizon).alias("target_ts"),
            "prediction",
            aqi_category(F.col("prediction")).alias("aqi_category"),
        )
    )


def _build_transition_table(model: PipelineModel, initial_df: DataFrame) -> DataFrame:
    """Return all transitions per observed weather bin combination, sorted by PM2.5 bin and hour."""
    bin_edges = get_bucketizer(model).getSplitsArray()[FEATURES.index("pm2_5")]
    grid_df = (
        initial_df.groupBy(*_WEATHER_BIN_COLUMNS)
        .agg(
            F.min("temperature").alias("temperature"),
            F.min("humidity").alias("humidity"),
        )
        .repartition(
            min(32, initial_df.sparkSession.sparkContext.defaultParallelism),
            *_WEATHER_BIN_COLUMNS
        )
        .drop(*_WEATHER_BIN_COLUMNS)
        .withColumn("pm2_5", F.explode(F.lit(bin_edges[:-1])))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    bucketizer = Bucketizer(
        splits=bin_edges, inputCol="prediction", outputCol="next_bin"
    )
    steps = F.sort_array(
        F.collect_list(F.struct("pm2_5_bin", "hour", "prediction", "next_bin"))
    )
    predictions_df = bucketizer.transform(add_model_predictions(model, grid_df))
    return predictions_df.groupBy(*_WEATHER_BIN_COLUMNS).agg(steps.alias("steps"))

"""Forecast the next hour for every live reading."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import main
from airloom.sources.tables import read_table
from airloom.streaming.backlog import LineSource
from airloom.streaming.scoring import DriftRule, ModelRefresh, forecast_scoring


def run(
    spark: SparkSession,
    source: str,
    output: str,
    model: str | None = None,
    history: str | None = None,
    drift_tolerance: float = DriftRule.tolerance,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a forecast for each finalized reading to OUTPUT/forecasts and return all forecasts.

    Pass either MODEL, as saved by next-hour-training, or HISTORY, a Parquet table of readings.
    With HISTORY the job trains its own model, and retrains whenever the live error exceeds
    DRIFT_TOLERANCE times that of the persistence baseline (repeating the current value).

    See stream-ingest for SOURCE, FILES_PER_BATCH and EVERY.
    """
    if (model is None) == (history is None):
        raise ValueError("Give either a model or a history")
    feed = LineSource(spark, source, output, files_per_batch)
    if model is not None:
        return feed.run(forecast_scoring(feed.lines, output, model), every)
    history_df = read_table(spark, history, schemas.READINGS_SCHEMA)
    model_refresh = ModelRefresh(history_df, output, DriftRule(drift_tolerance))
    feed.run(model_refresh.stream(feed.lines), every)
    return model_refresh.forecasts.read_all()


if __name__ == "__main__":
    main(run)

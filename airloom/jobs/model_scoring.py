"""Score feature rows with a saved random forest model."""

from pyspark.sql import DataFrame, SparkSession

from airloom.forecasting.forest import load_model, predict
from airloom.jobs.command import FileFormat, main
from airloom.schemas import READING_KEY_COLUMNS
from airloom.sinks.files import overwrite_and_read_back
from airloom.sources.tables import read_features


def run(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    input_format: FileFormat = "csv",
) -> DataFrame:
    """Overwrite the Parquet table OUTPUT/predictions with pm2_5 and pm2_5_pred per feature row."""
    scored_df = predict(
        load_model(model), read_features(spark, features, input_format), "pm2_5_pred"
    )
    predictions_df = scored_df.select(*READING_KEY_COLUMNS, "pm2_5", "pm2_5_pred")
    return overwrite_and_read_back(
        predictions_df, f"{output}/predictions", compress=True
    )


if __name__ == "__main__":
    main(run)

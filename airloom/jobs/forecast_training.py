"""Tune, evaluate and save a random forest on the feature rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting import forest
from airloom.forecasting.splits import split_by_row
from airloom.forecasting.tuning import (
    TuningGrid,
    select_best_size,
    cross_validate,
    build_grid_report,
)
from airloom.jobs.command import FileFormat, main
from airloom.operators.predictions import error_metrics
from airloom.schemas import READING_KEY_COLUMNS
from airloom.session import run_concurrently
from airloom.sinks.files import MAX_UNCOMPRESSED_ROWS, write_table, write_tables
from airloom.sources.tables import read_features, read_table
from airloom.storage import FileSystemClient

PREDICTIONS_SCHEMA = "ts timestamp, region string, pm2_5 double, prediction double"
METRICS_SCHEMA = "metric string, value double"


def run(
    spark: SparkSession,
    features: str,
    output: str,
    input_format: FileFormat = "csv",
    leak_free: bool = False,
    overwrite: bool = False,
    max_plain_rows: int = MAX_UNCOMPRESSED_ROWS,
    *,
    grid: TuningGrid = TuningGrid(),
) -> DataFrame:
    """Tune and evaluate a random forest using an 80/20 train/test split.

    Writes the model to OUTPUT, plus test predictions, metrics (RMSE, R2) and cross-validation
    results as CSV. Fails if the model or predictions exist, unless OVERWRITE is set. LEAK_FREE
    avoids target leakage by excluding the rate of change, which is computed from the label.
    With more than MAX_PLAIN_ROWS test rows, the predictions are compressed (.csv.gz).

    Returns all rows with is_test, test predictions, the selected hyperparameters and the metrics.
    """
    fs = FileSystemClient(spark, output)
    for name in ("model", "predictions"):
        if not overwrite and fs.exists(f"{output}/{name}"):
            raise FileExistsError(f"{output}/{name} exists; ask to overwrite it")

    feature_columns = forest.LEAK_FREE_FEATURES if leak_free else forest.ROW_FEATURES
    key_and_label_columns = [*READING_KEY_COLUMNS, "pm2_5"]
    split_df = split_by_row(
        read_features(spark, features, input_format).select(
            *key_and_label_columns, *feature_columns
        )
    )
    train_df = split_df.filter(~F.col("is_test"))
    test_df = split_df.filter("is_test")

    cv_errors = (
        cross_validate(train_df, feature_columns, grid=grid)
        if len(grid.sizes()) > 1
        else {}
    )
    best_size = select_best_size(cv_errors) if cv_errors else grid.sizes()[0]
    model = forest.fit_forest(train_df, feature_columns, size=best_size)

    def write_predictions() -> None:
        scored_df = forest.predict(model, test_df).select(
            *key_and_label_columns, "prediction"
        )
        compress = test_df.count() > max_plain_rows
        write_table(scored_df, f"{output}/predictions", "csv", overwrite, compress)

    save_model = partial(forest.save_model, model, f"{output}/model", overwrite)
    run_concurrently(spark, [save_model, write_predictions])
    predictions_df = read_table(
        spark, f"{output}/predictions", PREDICTIONS_SCHEMA, "csv"
    )
    reports = {
        "metrics": error_metrics(predictions_df).select("metric", "value"),
        "grid": build_grid_report(spark, cv_errors),
    }
    write_tables(reports, output, "csv")

    metrics = dict(
        read_table(spark, f"{output}/metrics", METRICS_SCHEMA, "csv").take(2)
    )
    test_predictions_df = predictions_df.withColumn("is_test", F.lit(True))
    return test_predictions_df.unionByName(train_df, allowMissingColumns=True).select(
        *key_and_label_columns,
        "is_test",
        "prediction",
        F.lit(best_size.num_trees).alias("num_trees"),
        F.lit(best_size.max_depth).alias("max_depth"),
        F.lit(metrics["RMSE"]).cast("double").alias("rmse"),
        F.lit(metrics["R2"]).cast("double").alias("r2"),
    )


if __name__ == "__main__":
    main(run)

"""Export the dashboard dataset and the data for its four charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import schemas
from airloom.jobs.command import FileFormat, main
from airloom.operators.buckets import BUCKET, sort_within_buckets, write_bucketed_tables
from airloom.operators.categories import category_shares, spikes, with_category
from airloom.operators.charts import to_chart_series
from airloom.operators.correlation import correlation_matrix
from airloom.operators.predictions import with_prediction
from airloom.session import run_concurrently
from airloom.sinks.files import (
    MAX_UNCOMPRESSED_ROWS,
    sort_for_write,
    write_table,
    write_tables,
)
from airloom.sources.forecasts import read_forecasts
from airloom.sources.tables import (
    read_features,
    read_table,
    get_schema_ddl,
    create_small_dataframe,
)
from airloom.storage import FileSystemClient, materialize

DASHBOARD_SCHEMA = f"{schemas.FEATURES_SCHEMA}, aqi_category string, pm2_5_pred double"


def _build_dashboard_rows(
    features: DataFrame, forecasts: DataFrame | None = None, buckets: Sequence[str] = ()
) -> DataFrame:
    categorized_df = with_category(features)
    if forecasts is None:
        return categorized_df.withColumn("pm2_5_pred", F.lit(None).cast("double"))
    return with_prediction(categorized_df, forecasts, buckets)


def _get_category_shares_and_count(features: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized category shares (at most four rows) and the feature row count."""
    shares_df = category_shares(features)
    share_rows = shares_df.collect()
    materialized_df = create_small_dataframe(
        features.sparkSession, share_rows, get_schema_ddl(shares_df)
    ).coalesce(1)
    return materialized_df, sum(row.reading_count for row in share_rows)


def export(
    features: DataFrame,
    forecasts: DataFrame | None,
    output: str,
    file_format: FileFormat = "csv",
    max_plain_rows: int = MAX_UNCOMPRESSED_ROWS,
) -> None:
    """Write all outputs of ``run`` from the given DataFrames.

    Large tables are bucketed once by time range, so they can be joined and sorted without a
    shuffle. Otherwise the join is materialized once and reused for all outputs.
    """
    shares_df, row_count = _get_category_shares_and_count(features)
    is_large = row_count > max_plain_rows
    input_dfs = [features] if forecasts is None else [features, forecasts]
    if is_large and (
        bucketed_dfs := write_bucketed_tables(input_dfs, schemas.READING_KEY_COLUMNS)
    ):
        actuals_df = bucketed_dfs[0]
        dashboard_df = _build_dashboard_rows(*bucketed_dfs, buckets=[BUCKET])
        sorted_df = sort_within_buckets(dashboard_df, schemas.READING_KEY_COLUMNS)
    else:
        actuals_df = dashboard_df = materialize(
            _build_dashboard_rows(*input_dfs), "dashboard", "zstd"
        )
        sorted_df = sort_for_write(dashboard_df, *schemas.READING_KEY_COLUMNS)

    tables = {
        "dashboard_data": sorted_df,
        "series": to_chart_series(
            dashboard_df, actual="pm2_5", lagged="pm2_5_lag1", predicted="pm2_5_pred"
        ),
        "spikes": spikes(actuals_df),
        "category_shares": shares_df,
        "correlation_matrix": correlation_matrix(actuals_df),
    }
    write_tasks = [lambda: write_tables(tables, output, file_format, is_large)]
    predictions_df = dashboard_df.select(
        *schemas.READING_KEY_COLUMNS, "pm2_5", "pm2_5_pred"
    )
    if forecasts is not None:
        write_tasks.append(
            lambda: write_table(
                predictions_df, f"{output}/predictions", compress=is_large
            )
        )
    elif FileSystemClient(features.sparkSession, output).exists(
        f"{output}/predictions"
    ):
        write_tasks.append(
            lambda: write_table(predictions_df.limit(0), f"{output}/predictions")
        )
    run_concurrently(features.sparkSession, write_tasks)


def read_dashboard(
    spark: SparkSession, output: str, file_format: FileFormat = "csv"
) -> DataFrame:
    """Read the dashboard rows that ``export`` wrote to ``output``."""
    return read_table(spark, f"{output}/dashboard_data", DASHBOARD_SCHEMA, file_format)


def run(
    spark: SparkSession,
    features: str,
    output: str,
    forecasts: str | None = None,
    input_format: FileFormat = "csv",
    file_format: FileFormat = "csv",
    max_plain_rows: int = MAX_UNCOMPRESSED_ROWS,
) -> DataFrame:
    """Write the feature rows with category and prediction, sorted by timestamp, and return them.

    Writes dashboard_data, series, spikes, category_shares and correlation_matrix to OUTPUT. With
    FORECASTS it also writes predictions as Parquet; a rerun without them truncates that table.
    FORECASTS are the predictions of forecast-training or model-scoring, or a table of model runs.
    With more than MAX_PLAIN_ROWS feature rows, the CSV files are compressed (.csv.gz).
    """
    forecasts_df = None if forecasts is None else read_forecasts(spark, forecasts)
    features_df = read_features(spark, features, input_format)
    export(features_df, forecasts_df, output, file_format, max_plain_rows)
    return read_dashboard(spark, output, file_format)


if __name__ == "__main__":
    main(run)

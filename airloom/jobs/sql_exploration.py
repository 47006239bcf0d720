"""Run an ad hoc SQL query against the feature table."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs.command import FileFormat, main
from airloom.operators.rolling import rolling_average
from airloom.operators.views import register_views
from airloom.sinks.files import overwrite_and_read_back
from airloom.sources.tables import read_features


def run(
    spark: SparkSession,
    features: str,
    sql: str,
    output: str | None = None,
    input_format: FileFormat = "csv",
) -> DataFrame:
    """Run SQL and return its result. If OUTPUT is set, also write it to OUTPUT/result as CSV.

    The air_quality view exposes the feature table. The avg_pm25_windowed view has ts, region and
    pm2_5, plus avg_pm25_24h and value_count over a trailing 24-row window per region.
    """
    features_df = read_features(spark, features, input_format)
    register_views(features_df, rolling_average(features_df))
    result = spark.sql(sql)
    return (
        overwrite_and_read_back(result, f"{output}/result", "csv") if output else result
    )


if __name__ == "__main__":
    main(run)

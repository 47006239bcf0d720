"""Generate the four trend reports from the feature table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.measures import CATEGORIES
from airloom.jobs.command import FileFormat, main
from airloom.operators.categories import category_counts
from airloom.operators.ranking import peaks
from airloom.operators.rolling import TREND_COLUMNS, rolling_average_and_trend
from airloom.operators.series import pm25_rows
from airloom.operators.views import register_views
from airloom.sinks.files import write_tables
from airloom.sources.tables import read_features
from airloom.storage import materialize


def run(
    spark: SparkSession,
    features: str,
    output: str,
    input_format: FileFormat = "csv",
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Overwrite the highest_rolling_average, peaks, rising_trend and category_counts reports.

    Also registers the air_quality and avg_pm25_windowed SQL views in the session. Returns one
    summary row per region.
    """
    features_df = read_features(spark, features, input_format)
    series = pm25_rows(features_df)
    if input_format == "csv":
        series = materialize(series, "series")
    trends = materialize(rolling_average_and_trend(series), "trends")
    register_views(features_df, trends)

    max_averages = trends.groupBy("region").agg(
        F.max("avg_pm25_24h").alias("max_avg_pm25_24h")
    )
    reports = {
        "highest_rolling_average": max_averages.orderBy(
            F.desc("max_avg_pm25_24h"), "region"
        ),
        "peaks": peaks(trends).drop("peak_no"),
        "rising_trend": trends.select(*TREND_COLUMNS),
        "category_counts": category_counts(trends).orderBy("region", "aqi_category"),
    }
    write_tables(reports, output, file_format)
    return _build_summary(**reports)


def _build_summary(
    highest_rolling_average: DataFrame,
    peaks: DataFrame,
    rising_trend: DataFrame,
    category_counts: DataFrame,
) -> DataFrame:
    """Summarise the reports in one row per region.

    A union followed by an aggregation needs only one shuffle and preserves the null region.
    """

    def count_readings(category: str) -> Column:
        count = F.when(
            F.col("aqi_category") == category, F.col("reading_count")
        ).otherwise(0)
        return F.sum(count).alias(f"{category.lower()}_count")

    reports = (
        highest_rolling_average,
        peaks.select("region", F.col("pm2_5").alias("peak")),
        rising_trend.select("region", "increase_flag"),
        category_counts,
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return combined_df.groupBy("region").agg(
        F.max("max_avg_pm25_24h").alias("max_avg_pm25_24h"),
        F.count("peak").alias("peak_count"),
        F.count_if(F.col("increase_flag") == 1).alias("rising_count"),
        *map(count_readings, CATEGORIES),
    )


if __name__ == "__main__":
    main(run)

"""Temporary views for ad hoc SQL analysis."""

from pyspark.sql import DataFrame

FEATURE_VIEW = "air_quality"
ROLLING_VIEW = "avg_pm25_windowed"


def register_views(features: DataFrame, rolling_averages: DataFrame) -> None:
    """Register the features and their 24-row rolling averages as session-scoped temp views."""
    features.createOrReplaceTempView(FEATURE_VIEW)
    columns = ("ts", "region", "pm2_5", "avg_pm25_24h", "value_count")
    rolling_averages.select(*columns).createOrReplaceTempView(ROLLING_VIEW)

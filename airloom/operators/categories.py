"""Classify and aggregate readings by air-quality category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.measures import MODERATE_LIMIT, aqi_category, is_spike
from airloom.schemas import READING_KEY_COLUMNS


def with_category(readings: DataFrame) -> DataFrame:
    """Add an ``aqi_category`` column derived from ``pm2_5``."""
    return readings.withColumn("aqi_category", aqi_category(F.col("pm2_5")))


def category_counts(readings: DataFrame) -> DataFrame:
    """Count readings per region and category."""
    grouped = with_category(readings).groupBy("region", "aqi_category")
    return grouped.agg(F.count("*").alias("reading_count"))


def category_shares(readings: DataFrame) -> DataFrame:
    """Return each category's reading count and share of the total."""
    grouped = with_category(readings).groupBy("aqi_category")
    counts_df = grouped.agg(F.count("*").alias("reading_count"))
    # Collecting into one row is safe because there are at most four categories.
    summary_df = counts_df.agg(
        F.collect_list(F.struct(*counts_df.columns)).alias("categories"),
        F.sum("reading_count").alias("total"),
    )
    share = F.col("reading_count") / F.col("total")
    return (
        summary_df.select(F.inline("categories"), "total")
        .withColumn("share", share)
        .drop("total")
    )


def spikes(readings: DataFrame, limit: float = MODERATE_LIMIT) -> DataFrame:
    """Return readings whose PM2.5 exceeds ``limit``, with their category."""
    spikes_df = readings.filter(is_spike(F.col("pm2_5"), limit))
    return with_category(spikes_df.select(*READING_KEY_COLUMNS, "pm2_5"))

"""Report data quality issues in the feed that pivoting to wide format would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.statistics import has_variation
from airloom.operators.reshape import measure_values, pivot
from airloom.schemas import MEASURE_COLUMNS


def feed_quality(long_df: DataFrame) -> DataFrame:
    """Count unusable lines, duplicate lines, conflicts and incomplete readings per region.

    A line is usable if it has a value for a known metric. A conflict is a timestamp and metric with
    differing values. Lines are aggregated per reading first to reduce skew from large regions.
    """
    measure_exprs = measure_values().values()
    reading_stats_df = pivot(
        long_df,
        F.count("*").alias("lines"),
        sum(F.count(expr) for expr in measure_exprs).alias("usable"),
        sum((F.count(expr) > 0).cast("int") for expr in measure_exprs).alias("metrics"),
        sum(
            has_variation(expr).eqNullSafe(True).cast("int") for expr in measure_exprs
        ).alias("conflicts"),
    )
    return reading_stats_df.groupBy("region").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.col("lines") - F.col("usable")).alias("unusable_count"),
        F.sum(F.col("usable") - F.col("metrics")).alias("repeat_count"),
        F.sum("conflicts").alias("conflict_count"),
        F.count("*").alias("reading_count"),
        F.count_if(F.col("metrics") < len(MEASURE_COLUMNS)).alias("incomplete_count"),
    )

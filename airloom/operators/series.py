"""PM2.5 time series for each region.

Readings may have duplicate timestamps. A series has one *point* per timestamp, holding the maximum
finite value.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.functions import statistics
from airloom.functions.clock import add_hours, hour_start, hours_between
from airloom.functions.measures import finite_or_null, finite_measure_columns, is_finite
from airloom.operators.slicing import IS_OWN, SLICE, Slices
from airloom.schemas import READING_KEY_COLUMNS

_HOURS_PER_BLOCK = 1024


def pm25_rows(readings: DataFrame) -> DataFrame:
    """Select timestamp, region and PM2.5, replacing non-finite values with null."""
    return readings.select(
        *READING_KEY_COLUMNS, finite_or_null(F.col("pm2_5")).alias("pm2_5")
    )


def pm25_values(readings: DataFrame) -> DataFrame:
    """Select timestamp, region and PM2.5 for readings that have a finite value."""
    return readings.filter(is_finite(F.col("pm2_5"))).select(
        *READING_KEY_COLUMNS, "pm2_5"
    )


def points(readings: DataFrame) -> DataFrame:
    """Deduplicate by region and timestamp, keeping the maximum finite PM2.5."""
    return (
        pm25_values(readings).groupBy("region", "ts").agg(F.max("pm2_5").alias("pm2_5"))
    )


def sliced_points(
    readings: DataFrame, before: int, after: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Return the points in overlapping slices and a window spec for accessing adjacent points.

    Timestamps are deduplicated within the sorted slices to avoid an extra shuffle. If duplicates
    would skew a slice, they are aggregated first instead.
    """
    pm25_df = pm25_values(readings)
    slices = Slices(pm25_df, ["region"], ["ts"], before, after)
    if slices.is_crowded:
        return slices.overlap(points(pm25_df)), slices.window
    next_ts = F.lead("ts").over(slices.partition.orderBy("ts", "pm2_5"))
    flagged_df = slices.overlap(pm25_df).withColumn(
        "is_greatest", ~next_ts.eqNullSafe(F.col("ts"))
    )
    return flagged_df.filter("is_greatest").drop("is_greatest"), slices.window


def points_with_previous(readings: DataFrame) -> DataFrame:
    """Return each point with its region's preceding PM2.5 value as ``previous``."""
    sliced_df, window = sliced_points(readings, before=1)
    lagged_df = sliced_df.withColumn("previous", F.lag("pm2_5").over(window))
    return lagged_df.filter(IS_OWN).drop(SLICE, IS_OWN)


def find_reporting_gaps(readings: DataFrame, threshold_hours: float = 1.0) -> DataFrame:
    """Find gaps over ``threshold_hours`` per region, ignoring readings with no finite measure."""
    has_measure = F.coalesce(*finite_measure_columns().values()).isNotNull()
    reports_df = readings.filter(has_measure).select("region", "ts")
    slices = Slices(reports_df, ["region"], ["ts"], before=1)
    return (
        slices.overlap(reports_df.distinct() if slices.is_crowded else reports_df)
        .withColumn("gap_start", F.lag("ts").over(slices.window))
        .withColumn("gap_hours", hours_between("gap_start", "ts"))
        .filter(F.col(IS_OWN) & (F.col("gap_hours") > threshold_hours))
        .select("region", "gap_start", F.col("ts").alias("gap_end"), "gap_hours")
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Return the count and mean of finite PM2.5 values per region and clock hour."""
    return (
        pm25_values(readings)
        .groupBy("region", hour_start("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("value_count"),
            statistics.mean(F.col("pm2_5")).alias("pm2_5"),
        )
    )


def lead_by_region(col_name: str) -> Column:
    """Return ``col_name`` from the region's next row. Expects one row per region and hour.

    A region has at most 8,784 such rows a year regardless of reporting frequency, so an unsliced
    window is safe.
    """
    return F.lead(col_name).over(Window.partitionBy("region").orderBy("hour_start"))


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample PM2.5 to an hourly series per region, linearly interpolating missing hours."""
    value, span, block, step = map(F.col, ("pm2_5", "span", "block", "step"))
    hours_to_next = hours_between("hour_start", lead_by_region("hour_start")).cast(
        "int"
    )
    spans_df = hourly_means(readings).withColumns(
        {
            "span": F.coalesce(hours_to_next, F.lit(1)),
            "next_value": lead_by_region("pm2_5"),
        }
    )
    # Explode gaps in blocks and repartition, so an outlier timestamp cannot overload one task.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_offsets = F.sequence(F.lit(0), span - 1, F.lit(_HOURS_PER_BLOCK))
    hour_offsets = F.sequence(block, F.least(block + _HOURS_PER_BLOCK, span) - 1)
    interpolated_value = value + (F.col("next_value") - value) * step / span
    return (
        spans_df.withColumn("block", F.explode(block_offsets))
        .repartition(num_partitions, "region", "hour_start", "block")
        .withColumn("step", F.explode(hour_offsets))
        .select(
            "region",
            add_hours("hour_start", step).alias("hour_start"),
            F.when(step == 0, F.col("value_count")).otherwise(0).alias("value_count"),
            F.when(step == 0, value).otherwise(interpolated_value).alias("pm2_5"),
        )
    )

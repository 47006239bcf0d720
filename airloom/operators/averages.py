"""Averages, profiles and sketches. Each is a single aggregation with a map-side combine."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import hour_start, utc_date, utc_hour
from airloom.functions.measures import finite_measure_columns, is_spike, two_decimals
from airloom.operators.series import pm25_values
from airloom.schemas import MEASURE_COLUMNS

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# The rank error is at most 0.1 % of a region's value count.
_PERCENTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8 %.
_SKETCH_BITS = 14

Mean = Callable[[str], Column]


def hourly_totals(cleaned: DataFrame) -> DataFrame:
    """Sum and count each measure per hour across all regions. ``ts`` is the start of the hour."""
    return cleaned.groupBy(hour_start("ts").alias("ts")).agg(
        *(F.sum(measure).alias(f"{measure}_sum") for measure in MEASURE_COLUMNS),
        *(F.count(measure).alias(f"{measure}_count") for measure in MEASURE_COLUMNS),
    )


def mean_of_totals(measure: str) -> Column:
    """Compute the mean of the underlying readings from ``hourly_totals``; pass this as ``mean``."""
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def rounded_means(prefix: str, mean: Mean = F.avg) -> list[Column]:
    """Return each measure's mean, rounded to two decimals and aliased ``{prefix}_{measure}``."""
    return [
        two_decimals(mean(measure)).alias(f"{prefix}_{measure}")
        for measure in MEASURE_COLUMNS
    ]


def daily_averages(cleaned: DataFrame, mean: Mean = F.avg) -> DataFrame:
    """Average each measure by date across all regions."""
    return cleaned.groupBy(utc_date("ts").alias("date")).agg(
        *rounded_means("avg", mean)
    )


def hourly_averages(cleaned: DataFrame, mean: Mean = F.avg) -> DataFrame:
    """Average each measure by date and hour across all regions."""
    by_hour = cleaned.groupBy(
        utc_date("ts").alias("date"), utc_hour("ts").alias("hour")
    )
    return by_hour.agg(*rounded_means("hourly", mean))


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute each measure's mean and the share of spikes by region and hour of day."""
    return (
        readings.withColumns(finite_measure_columns())
        .groupBy("region", utc_hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("reading_count"),
            *(F.avg(measure).alias(f"avg_{measure}") for measure in MEASURE_COLUMNS),
            F.avg(is_spike(F.col("pm2_5")).cast("int")).alias("spike_share"),
        )
    )


def approximate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of PM2.5 for each region."""
    estimates = F.percentile_approx(
        "pm2_5", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    columns = (estimates[index].alias(name) for index, name in enumerate(PERCENTILES))
    return (
        pm25_values(readings)
        .groupBy("region")
        .agg(F.count("*").alias("value_count"), *columns)
    )


def approximate_region_counts(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting regions and regions with a spike, per date.

    The row with a null date is the grand total, merged from the daily HyperLogLog sketches.
    """
    region_cols = {
        "reporting_regions": F.col("region"),
        "unhealthy_regions": F.when(is_spike(F.col("pm2_5")), F.col("region")),
    }
    # Hash the values first, because HLL sketches ignore empty strings.
    hashes = {
        name: F.when(col.isNotNull(), F.xxhash64(col))
        for name, col in region_cols.items()
    }
    daily_sketches = readings.groupBy(utc_date("ts").alias("date")).agg(
        F.count("*").alias("reading_count"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    grand_total = daily_sketches.agg(
        F.coalesce(F.sum("reading_count"), F.lit(0)).alias("reading_count"),
        *(F.hll_union_agg(name, True).alias(name) for name in region_cols),
    )
    sketches = daily_sketches.unionByName(grand_total, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in region_cols}
    )

"""Peak PM2.5 readings and region rankings by pollution level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.clock import DAY_MICROS, utc_date, utc_hour
from airloom.functions.measures import CATEGORIES, aqi_category
from airloom.operators.series import pm25_rows, pm25_values, points
from airloom.operators.slicing import Slices
from airloom.storage import materialize

PEAK_COUNT = 10


def peaks(readings: DataFrame, top_n: int = PEAK_COUNT) -> DataFrame:
    """Return the ``top_n`` readings by PM2.5, numbered from 1. Break ties by time, then region."""
    sort_keys = [(-F.col("pm2_5")).alias("depth"), "ts", "region"]
    top_df = pm25_values(readings).orderBy(F.desc("pm2_5"), "ts", "region").limit(top_n)
    return (
        top_df.agg(
            F.sort_array(F.collect_list(F.struct(*sort_keys, "pm2_5"))).alias("peaks")
        )
        .select(F.posexplode("peaks").alias("position", "peak"))
        .select(
            (F.col("position") + 1).alias("peak_no"),
            "peak.ts",
            "peak.region",
            "peak.pm2_5",
        )
    )


def region_peaks(readings: DataFrame, top_n: int = PEAK_COUNT) -> DataFrame:
    """Return the ``top_n`` points by PM2.5 in each region, numbered from 1.

    Spark also applies the limit before the shuffle, so each task sends at most ``top_n`` rows per
    region.
    """
    rank_window = Window.partitionBy("region").orderBy(F.desc("pm2_5"), "ts")
    return (
        points(readings)
        .select(
            "region", F.row_number().over(rank_window).alias("peak_no"), "ts", "pm2_5"
        )
        .filter(F.col("peak_no") <= top_n)
    )


def rank_regions(
    df: DataFrame, period_col: str, score: Column, rank_col: str
) -> DataFrame:
    """Rank regions by descending ``score`` within each period, with SQL ``RANK`` semantics.

    The number of regions grows with the sensor network, so ranking is done per slice. The overall
    rank is the rank within the slice plus the number of regions in earlier slices, excluding ties.
    """
    scored_df = materialize(df.withColumn("_place", -score), "scores")
    slices = Slices(scored_df, [period_col], ["_place", "region"])
    rank_in_slice = F.rank().over(slices.partition.orderBy("_place"))
    ranked_df = slices.distribute(scored_df).withColumn(rank_col, rank_in_slice)
    ranked_df = slices.with_outside_sums(
        ranked_df, scored_df, [period_col], {"_ahead": F.lit(1)}
    )
    ranked_df = slices.with_outside_sums(
        ranked_df, scored_df, [period_col, "_place"], {"_tied": F.lit(1)}
    )
    rank = F.col(rank_col) + F.col("_ahead") - F.col("_tied")
    return ranked_df.select(*df.columns, rank.alias(rank_col))


def _rounded_mean() -> Column:
    """Round the mean to remove floating-point noise that depends on summation order."""
    return F.round("avg_pm2_5", 6)


def last_day_ranking(readings: DataFrame) -> DataFrame:
    """Rank regions by their mean PM2.5 over the 24 hours up to the table's latest reading."""
    latest_micros = readings.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    cutoff_ts = F.timestamp_micros(F.lit(latest_micros - DAY_MICROS))
    means_df = (
        pm25_values(readings)
        .filter(F.col("ts") > cutoff_ts)
        .groupBy(cutoff_ts.alias("since"), "region")
        .agg(F.count("*").alias("value_count"), F.avg("pm2_5").alias("avg_pm2_5"))
    )
    return rank_regions(means_df, "since", _rounded_mean(), "pollution_rank").drop(
        "since"
    )


def _aggregate_daily_by_region(pm25_df: DataFrame) -> DataFrame:
    hour_bit = F.call_function(
        "shiftleft", F.isnotnull("pm2_5").cast("int"), utc_hour("ts")
    )
    return (
        pm25_df.groupBy(utc_date("ts").alias("date"), "region")
        .agg(
            F.count("pm2_5").alias("value_count"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_covered"),
            F.avg("pm2_5").alias("avg_pm2_5"),
            F.max("pm2_5").alias("max_pm2_5"),
        )
        .withColumn("aqi_category", aqi_category(_rounded_mean()))
    )


def daily_hotspots(readings: DataFrame) -> DataFrame:
    """Return daily PM2.5 statistics, coverage, AQI category and rank for each region."""
    daily_df = _aggregate_daily_by_region(pm25_values(readings))
    return rank_regions(daily_df, "date", _rounded_mean(), "day_rank")


def monthly_day_counts(readings: DataFrame, min_hours: int = 18) -> DataFrame:
    """Count the days in each AQI category per region and month, based on daily mean PM2.5.

    A day is rated only if at least ``min_hours`` hours have a value, so a sensor that reports
    only during rush hour cannot bias the rating. All other days with readings count as
    ``unrated_days``, even if every value is missing.
    """
    is_rated = F.col("hours_covered") >= min_hours
    category_counts = (
        F.count_if(is_rated & (F.col("aqi_category") == category)).alias(
            f"{category.lower()}_days"
        )
        for category in CATEGORIES[:-1]
    )
    daily_df = _aggregate_daily_by_region(pm25_rows(readings))
    return daily_df.groupBy("region", F.trunc("date", "month").alias("month")).agg(
        *category_counts,
        F.count_if(~is_rated).alias("unrated_days"),
        F.max(F.when(is_rated, F.col("avg_pm2_5"))).alias("worst_day_pm2_5"),
    )

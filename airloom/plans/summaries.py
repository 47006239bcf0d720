"""Queries that summarise readings: peaks, rankings, categories, profiles and correlations."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from airloom.operators import averages, categories, correlation, ranking
from airloom.plans.common_sql import (
    HOURLY_MEANS_CTE,
    POINTS_CTE,
    STORED_CTE,
    UTC_DATE,
    UTC_HOUR,
    category_sql,
    pearson_sql,
    per_measure,
)
from airloom.schemas import MEASURE_COLUMNS
from airloom.sources.tables import load


def peak_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest PM2.5 readings, before cleaning replaces outliers."""
    return ranking.peaks(load(spark, data_dir, "readings"))


PEAKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pm2_5 DESC, ts, region NULLS FIRST) AS INTEGER) AS peak_no,
    ts, region, pm2_5
FROM readings WHERE isfinite(pm2_5) QUALIFY peak_no <= 10
"""


def region_peak_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest PM2.5 readings per region."""
    return ranking.region_peaks(load(spark, data_dir, "readings"))


REGION_PEAKS_SQL = f"""
WITH {POINTS_CTE}
SELECT region,
    CAST(row_number() OVER (PARTITION BY region ORDER BY pm2_5 DESC, ts) AS INTEGER) AS peak_no,
    ts, pm2_5
FROM points QUALIFY peak_no <= 10
"""


def last_24_hours_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean PM2.5 over the last 24 hours of data."""
    return ranking.last_day_ranking(load(spark, data_dir, "readings"))


LAST_DAY_RANKING_SQL = """
SELECT region, count(*) AS value_count, avg(pm2_5) AS avg_pm2_5,
    rank() OVER (ORDER BY round(avg(pm2_5), 6) DESC) AS pollution_rank
FROM readings
WHERE isfinite(pm2_5) AND ts > (SELECT max(ts) FROM readings) - INTERVAL 24 HOUR
GROUP BY region
"""


def daily_hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's daily PM2.5 level, coverage and AQI category, ranked within each day."""
    return ranking.daily_hotspots(load(spark, data_dir, "readings"))


DAILY_HOTSPOTS_SQL = f"""
WITH days AS (
    SELECT {UTC_DATE} AS date, region, count(*) AS value_count,
        CAST(count(DISTINCT {UTC_HOUR}) AS INTEGER) AS hours_covered,
        avg(pm2_5) AS avg_pm2_5, max(pm2_5) AS max_pm2_5
    FROM readings WHERE isfinite(pm2_5) GROUP BY date, region)
SELECT *, {category_sql("round(avg_pm2_5, 6)")} AS aqi_category,
    rank() OVER (PARTITION BY date ORDER BY round(avg_pm2_5, 6) DESC) AS day_rank
FROM days
"""


def monthly_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Good, Moderate and Unhealthy days per region and month."""
    return ranking.monthly_day_counts(load(spark, data_dir, "readings"))


MONTHLY_DAY_COUNTS_SQL = f"""
WITH {STORED_CTE}, days AS (
    SELECT region, {UTC_DATE} AS date, avg(pm2_5) AS avg_pm2_5,
        {category_sql("round(avg_pm2_5, 6)")} AS aqi_category,
        count(DISTINCT {UTC_HOUR}) FILTER (WHERE pm2_5 IS NOT NULL) >= 18 AS rated
    FROM stored GROUP BY region, date)
SELECT region, CAST(date_trunc('month', date) AS DATE) AS month,
    count(*) FILTER (WHERE rated AND aqi_category = 'Good') AS good_days,
    count(*) FILTER (WHERE rated AND aqi_category = 'Moderate') AS moderate_days,
    count(*) FILTER (WHERE rated AND aqi_category = 'Unhealthy') AS unhealthy_days,
    count(*) FILTER (WHERE NOT rated) AS unrated_days,
    max(avg_pm2_5) FILTER (WHERE rated) AS worst_day_pm2_5
FROM days GROUP BY region, month
"""


def aqi_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per region and AQI category."""
    return categories.category_counts(load(spark, data_dir, "readings"))


CATEGORY_COUNTS_SQL = f"""
WITH {STORED_CTE}
SELECT region, {category_sql("pm2_5")} AS aqi_category, count(*) AS reading_count
FROM stored GROUP BY ALL
"""


def aqi_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each AQI category's share of all readings."""
    return categories.category_shares(load(spark, data_dir, "readings"))


CATEGORY_SHARES_SQL = f"""
WITH {STORED_CTE}
SELECT {category_sql("pm2_5")} AS aqi_category, count(*) AS reading_count,
    count(*) / (SELECT count(*) FROM readings) AS share
FROM stored GROUP BY aqi_category
"""


def spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with PM2.5 above 100, including sensor glitches."""
    return categories.spikes(load(spark, data_dir, "readings"))


SPIKES_SQL = f"""
SELECT ts, region, pm2_5, {category_sql("pm2_5")} AS aqi_category
FROM readings WHERE isfinite(pm2_5) AND pm2_5 > 100
"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's average and the share of spikes by region and UTC hour of day."""
    return averages.hour_of_day_profile(load(spark, data_dir, "readings"))


HOUR_OF_DAY_SQL = f"""
WITH {STORED_CTE}
SELECT region, {UTC_HOUR} AS hour, count(*) AS reading_count, {per_measure("avg(#) AS avg_#")},
    avg(CAST(pm2_5 > 100 AS INTEGER)) AS spike_share
FROM stored GROUP BY region, hour
"""


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's PM2.5 median and upper percentiles, which are robust to outliers."""
    return averages.approximate_percentiles(load(spark, data_dir, "readings"))


def approx_daily_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting regions and unhealthy regions, per day and overall."""
    return averages.approximate_region_counts(load(spark, data_dir, "readings"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of PM2.5, temperature and humidity."""
    return correlation.correlation_matrix(load(spark, data_dir, "readings"))


CORRELATION_MATRIX_SQL = f"WITH {STORED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{measure_a}' AS measure_a, '{measure_b}' AS measure_b,
    count({measure_a} + {measure_b}) AS pair_count, {pearson_sql(measure_a, measure_b)} AS correlation
    FROM stored""" for measure_a, measure_b in product(MEASURE_COLUMNS, repeat=2)
)


def region_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of PM2.5 with temperature and humidity per region."""
    return correlation.weather_correlation(load(spark, data_dir, "readings"))


WEATHER_CORRELATION_SQL = f"""
WITH {STORED_CTE}
SELECT region,
    count(pm2_5 + temperature) AS temperature_pairs,
    {pearson_sql("pm2_5", "temperature")} AS temperature_correlation,
    count(pm2_5 + humidity) AS humidity_pairs,
    {pearson_sql("pm2_5", "humidity")} AS humidity_correlation
FROM stored GROUP BY region
"""


def pm25_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of hourly mean PM2.5 at lags of 1 to 24 hours."""
    return correlation.autocorrelation(load(spark, data_dir, "readings"))


AUTOCORRELATION_SQL = f"""
WITH {HOURLY_MEANS_CTE},
pairs AS (
    SELECT CAST((epoch(late.hour_start) - epoch(early.hour_start)) / 3600 AS INTEGER) AS lag_hours,
        early.pm2_5 AS x, late.pm2_5 AS y
    FROM hourly_means late JOIN hourly_means early
        ON early.region IS NOT DISTINCT FROM late.region AND early.hour_start < late.hour_start
        AND early.hour_start >= late.hour_start - INTERVAL 24 HOUR)
SELECT CAST(lag_hours AS INTEGER) AS lag_hours, count(x) AS pair_count,
    CASE WHEN least(stddev_samp(x), stddev_samp(y)) >= 1e-9 THEN corr(x, y) END AS correlation
FROM range(1, 25) AS lags(lag_hours) LEFT JOIN pairs USING (lag_hours) GROUP BY ALL
"""

"""Queries that clean readings and derive features from them."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import feature_engineering
from airloom.operators import averages, cleaning
from airloom.operators.features import engineer_features, lag_and_rate
from airloom.operators.iterative_cleaning import replace_outliers_iteratively
from airloom.plans.common_sql import (
    CLEANED_CTE,
    FEATURES_CTE,
    LAG_AND_RATE,
    STORED_CTE,
    UTC_DATE,
    UTC_HOUR,
    cleaning_sql,
    per_measure,
    two_decimals_sql,
    zscores_sql,
)
from airloom.schemas import MEASURE_COLUMNS
from airloom.sinks.files import write_table
from airloom.sources.tables import load, table_path
from airloom.storage import create_scratch_dir


def measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, means, outlier bounds and z-score parameters for each measure."""
    return cleaning.measure_statistics(load(spark, data_dir, "readings"))


_MEASURE_STATISTICS_TEMPLATE = """
SELECT '#' AS measure, count(*) AS row_count, count(*) - count(#_stored) AS missing_count,
    avg(#_stored) AS mean, stddev_samp(#_filled) AS filled_stddev,
    mean - 3 * filled_stddev AS lower_bound, mean + 3 * filled_stddev AS upper_bound,
    count(*) FILTER (WHERE #_outlier) AS outlier_count,
    avg(#) AS clean_mean, stddev_samp(#) AS clean_stddev
FROM cleaned
"""
MEASURE_STATISTICS_SQL = f"WITH {CLEANED_CTE}" + "UNION ALL".join(
    _MEASURE_STATISTICS_TEMPLATE.replace("#", measure) for measure in MEASURE_COLUMNS
)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each measure's global mean."""
    return cleaning.clean(load(spark, data_dir, "readings"), cleaning.Spread.fill)


FILLED_READINGS_SQL = f"""
WITH {CLEANED_CTE} SELECT ts, region, {per_measure("#_filled AS #")} FROM filled
"""


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing values and three-sigma outliers with each measure's mean."""
    return cleaning.replace_outliers(load(spark, data_dir, "readings"))


REPLACED_OUTLIERS_SQL = f"""
WITH {CLEANED_CTE}
SELECT ts, region, {per_measure("#")},
    CAST(list_sum([{per_measure("CAST(#_outlier AS INTEGER)")}]) AS INTEGER) AS replaced_count
FROM cleaned
"""


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and clip outliers, so that high pollution readings remain high."""
    return cleaning.clean(load(spark, data_dir, "readings"), cleaning.Spread.clip)


CLIPPED_OUTLIERS_SQL = f"""
WITH {CLEANED_CTE}
SELECT ts, region, {per_measure('''CASE WHEN #_outlier
    THEN #_mean + 3 * #_stddev * sign(#_filled - #_mean) ELSE #_filled END AS #''')}
FROM bounded
"""


def zscore_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add z-scores to the stored measures so that extremes are comparable across measures."""
    return cleaning.standardise(load(spark, data_dir, "readings"))


ZSCORES_SQL = f"WITH {STORED_CTE} SELECT *, {zscores_sql()} FROM stored"


def clean_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and standardise readings using per-region statistics."""
    return cleaning.clean_by_region(load(spark, data_dir, "readings"))


CLEANED_BY_REGION_SQL = f"""
WITH {STORED_CTE}, {cleaning_sql("PARTITION BY region")}
SELECT ts, region, {per_measure("#")}, {zscores_sql("PARTITION BY region")} FROM cleaned
"""


def iterative_outlier_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outliers until none remain, write the readings and return the iteration report."""
    result = replace_outliers_iteratively(load(spark, data_dir, "readings"))
    write_table(result.readings, f"{create_scratch_dir(spark, 'iterated')}/readings")
    return result.report


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cleaned measures by day across all regions."""
    return averages.daily_averages(cleaning.clean(load(spark, data_dir, "readings")))


DAILY_AVERAGES_SQL = f"""
WITH {CLEANED_CTE}
SELECT {UTC_DATE} AS date, {per_measure(two_decimals_sql("avg(#)") + " AS avg_#")}
FROM cleaned GROUP BY date
"""


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cleaned measures by date and hour across all regions."""
    return averages.hourly_averages(cleaning.clean(load(spark, data_dir, "readings")))


HOURLY_AVERAGES_SQL = f"""
WITH {CLEANED_CTE}
SELECT {UTC_DATE} AS date, {UTC_HOUR} AS hour,
    {per_measure(two_decimals_sql("avg(#)") + " AS hourly_#")}
FROM cleaned GROUP BY date, hour
"""


def lag_rate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged PM2.5 and its rate of change over the whole table, ordered by timestamp."""
    return lag_and_rate(load(spark, data_dir, "readings"))


GLOBAL_LAG_SQL = f"""
WITH {STORED_CTE}
SELECT ts, region, pm2_5, {LAG_AND_RATE} FROM stored
WINDOW series AS (ORDER BY ts, region NULLS FIRST, pm2_5 NULLS FIRST)
"""


def lag_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged PM2.5 and its rate of change within each region."""
    return lag_and_rate(load(spark, data_dir, "readings"), by=["region"])


REGION_LAG_SQL = f"""
WITH {STORED_CTE}
SELECT ts, region, pm2_5, {LAG_AND_RATE} FROM stored
WINDOW series AS (PARTITION BY region ORDER BY ts, pm2_5 NULLS FIRST)
"""


def feature_engineering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features and the daily and hourly averages, then read the features back."""
    readings_path = table_path(data_dir, "readings")
    return feature_engineering.run(
        spark, readings_path, create_scratch_dir(spark, "features")
    )


FEATURE_ROWS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def store_features(spark: SparkSession, data_dir: str) -> str:
    """Write only the feature table as Parquet for downstream queries and return its path."""
    path = f"{create_scratch_dir(spark, 'features')}/features"
    write_table(engineer_features(load(spark, data_dir, "readings")).features, path)
    return path

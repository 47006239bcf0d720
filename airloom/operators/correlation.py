"""Pearson correlations. Each pair uses all rows in which both of its values are finite."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.measures import EPSILON, finite_measure_columns
from airloom.functions.statistics import pearson
from airloom.operators.series import hourly_means
from airloom.schemas import MEASURE_COLUMNS


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Compute the correlation matrix in a single pass, one row per ordered pair of measures."""

    def build_cell(measure_a: str, measure_b: str) -> Column:
        # Symmetric cells share the same expressions, so they are computed once and match exactly.
        x, y = map(F.col, sorted((measure_a, measure_b)))
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.regr_count(x, y).alias("pair_count"),
            (
                F.signum(pearson(x, y)) if measure_a == measure_b else pearson(x, y)
            ).alias("correlation"),
        )

    cells = F.array(*(build_cell(a, b) for a, b in product(MEASURE_COLUMNS, repeat=2)))
    matrix_df = readings.withColumns(finite_measure_columns()).agg(cells.alias("cells"))
    return matrix_df.select(F.inline("cells"))


def weather_correlation(readings: DataFrame) -> DataFrame:
    """Compute the correlation of PM2.5 with temperature and with humidity for each region."""
    agg_exprs = []
    for measure in ("temperature", "humidity"):
        column_pair = F.col("pm2_5"), F.col(measure)
        agg_exprs.append(F.regr_count(*column_pair).alias(f"{measure}_pairs"))
        agg_exprs.append(pearson(*column_pair).alias(f"{measure}_correlation"))
    return (
        readings.withColumns(finite_measure_columns()).groupBy("region").agg(*agg_exprs)
    )


def autocorrelation(readings: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Compute hourly PM2.5 autocorrelation for each lag, pairing values within the same region.

    The window runs over one row per region and hour, so a frame holds at most ``max_lag_hours``
    rows. Missing hours are not filled.
    """
    hourly_df = hourly_means(readings).withColumn(
        "hour", (F.unix_seconds("hour_start") / 3600).cast("int")
    )
    lag_window = (
        Window.partitionBy("region").orderBy("hour").rangeBetween(-max_lag_hours, -1)
    )
    pairs_df = (
        hourly_df.withColumn(
            "history", F.collect_list(F.struct("hour", "pm2_5")).over(lag_window)
        )
        .select("hour", "pm2_5", F.explode("history").alias("past"))
        .select(
            (F.col("hour") - F.col("past.hour")).alias("lag_hours"),
            "pm2_5",
            F.col("past.pm2_5").alias("past_pm2_5"),
        )
    )
    lag_range_df = readings.sparkSession.range(1, max_lag_hours + 1, numPartitions=1)
    all_lags_df = lag_range_df.select(F.col("id").cast("int").alias("lag_hours"))
    return (
        pairs_df.unionByName(all_lags_df, allowMissingColumns=True)
        .groupBy("lag_hours")
        .agg(
            F.count("pm2_5").alias("pair_count"),
            pearson(F.col("pm2_5"), F.col("past_pm2_5"), min_stddev=EPSILON).alias(
                "correlation"
            ),
        )
    )

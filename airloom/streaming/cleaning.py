"""Clean streaming values using statistics precomputed from historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.operators.cleaning import (
    MEASURE_STATISTICS_SCHEMA,
    Spread,
    measure_statistics,
)
from airloom.schemas import METRIC_TO_COLUMN
from airloom.sinks.versioned import VersionedTable
from airloom.sources.feed import parse_lines
from airloom.streaming.runtime import Stream, append_to_files


def clean_lines(lines: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Impute nulls, replace outliers and add z-scores for lines with a timestamp and known metric.

    ``stats_df`` holds the three rows returned by ``measure_statistics``.
    """
    stats_by_measure = {
        row.measure: row for row in stats_df.take(len(METRIC_TO_COLUMN))
    }

    def lookup_stat(stat_name: str) -> Column:
        values = [
            stats_by_measure[measure][stat_name]
            for measure in METRIC_TO_COLUMN.values()
        ]
        lookup = F.map_from_arrays(
            F.lit(list(METRIC_TO_COLUMN)), F.lit(values).cast("array<double>")
        )
        return lookup[F.col("metric")]

    bounds = Spread(lookup_stat("mean"), lookup_stat("filled_stddev"))
    scaler = Spread(lookup_stat("clean_mean"), lookup_stat("clean_stddev"))
    value = F.col("value")
    treatment = F.when(value.isNull(), "filled").when(
        bounds.is_outlier(value), "replaced"
    )
    id_columns = ["line_id"] if "line_id" in lines.columns else []
    return (
        parse_lines(lines)
        .filter(F.col("ts").isNotNull() & F.col("metric").isin(*METRIC_TO_COLUMN))
        .withColumn("clean_value", bounds.replace(value))
        .withColumn("treatment", treatment.otherwise("kept"))
        .withColumn("zscore", scaler.zscore(F.col("clean_value")))
        .select(
            *id_columns, "ts", "region", "metric", "clean_value", "treatment", "zscore"
        )
    )


def clean_with_history(lines: DataFrame, folder: str, history: DataFrame) -> Stream:
    """Append each cleaned line exactly once. Restarts reuse the statistics from the first run."""
    stats_table = VersionedTable(
        lines.sparkSession, f"{folder}/statistics", MEASURE_STATISTICS_SCHEMA
    )
    if not stats_table.versions():
        stats_table.commit(measure_statistics(history))
    cleaned_df = clean_lines(lines, stats_table.read_latest())
    return append_to_files(cleaned_df, f"{folder}/cleaned", f"{folder}/checkpoint")

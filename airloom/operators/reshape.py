"""Conversion between long rows (one metric each) and wide readings (three measures each)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.measures import measurement_or_null
from airloom.schemas import MEASURE_COLUMNS, METRIC_TO_COLUMN, READING_KEY_COLUMNS


def measure_values() -> dict[str, Column]:
    """Return an expression per measure: ``value`` if the row's metric matches, otherwise null."""
    return {
        measure: F.when(F.col("metric") == metric, F.col("value"))
        for metric, measure in METRIC_TO_COLUMN.items()
    }


def pivot(
    long_df: DataFrame, *extra_aggs: Column, key: Sequence[str] = READING_KEY_COLUMNS
) -> DataFrame:
    """Pivot to one reading per ``key`` (time and region by default), taking each metric's maximum.

    Rows with a null timestamp are dropped. Unknown metrics and null values still produce a
    reading. Supports streaming DataFrames. ``extra_aggs`` are additional aggregate expressions.
    """
    max_aggs = (
        F.max(value).alias(measure) for measure, value in measure_values().items()
    )
    return (
        long_df.filter(F.col("ts").isNotNull())
        .groupBy(*key)
        .agg(*max_aggs, *extra_aggs)
    )


def unpivot(readings: DataFrame) -> DataFrame:
    """Unpivot each reading into three long rows, dropping it unless all measures are valid."""
    cleaned_df = readings.withColumns(
        {name: measurement_or_null(F.col(name)) for name in MEASURE_COLUMNS}
    )
    metric_structs = (
        F.struct(F.lit(metric).alias("metric"), F.col(measure).alias("value"))
        for metric, measure in METRIC_TO_COLUMN.items()
    )
    return cleaned_df.dropna(subset=MEASURE_COLUMNS).select(
        *READING_KEY_COLUMNS, F.inline(F.array(*metric_structs))
    )

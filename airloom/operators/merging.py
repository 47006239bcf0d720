"""Deduplicate, upsert and merge readings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import utc_date
from airloom.functions.measures import finite_measure_columns
from airloom.schemas import MEASURE_COLUMNS, READING_KEY_COLUMNS


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by timestamp and region, keeping each measure's maximum finite value."""
    max_exprs = (
        F.max(value).alias(measure)
        for measure, value in finite_measure_columns().items()
    )
    return readings.groupBy(*READING_KEY_COLUMNS).agg(*max_exprs)


def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``; only non-null measures overwrite existing values.

    ``outcome`` marks each key as inserted, updated or unchanged. The inputs are unioned and
    aggregated, which takes one shuffle and treats a null region as a regular key.
    """
    update_aliases = {measure: f"new_{measure}" for measure in MEASURE_COLUMNS}
    target_df = existing_df.select(
        *READING_KEY_COLUMNS, *MEASURE_COLUMNS, F.lit(True).alias("is_stored")
    )
    source_df = updates_df.select(
        *READING_KEY_COLUMNS, *MEASURE_COLUMNS
    ).withColumnsRenamed(update_aliases)
    combined_df = (
        target_df.unionByName(source_df, allowMissingColumns=True)
        .groupBy(*READING_KEY_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*MEASURE_COLUMNS, *update_aliases.values(), "is_stored")
            )
        )
    )
    merged_cols = [
        F.coalesce(new, old).alias(old) for old, new in update_aliases.items()
    ]
    outcome = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(F.struct(*merged_cols) == F.struct(*MEASURE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return combined_df.select(
        *READING_KEY_COLUMNS, *merged_cols, outcome.alias("outcome")
    )


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named sources into one reading per timestamp and region, with each measure's maximum.

    The ``sources`` column lists the sources containing the key. ``has_conflict`` is true if their
    maximum values differ. Uses a single aggregation regardless of the number of duplicates.
    """
    tagged_dfs = (
        df.select(*READING_KEY_COLUMNS, *MEASURE_COLUMNS, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    combined_df = (
        reduce(DataFrame.union, tagged_dfs)
        .dropna(subset="ts")
        .withColumns(finite_measure_columns())
    )

    def max_per_source(column: str) -> Column:
        values = (
            F.when(F.col("source") == name, F.col(column)) for name in sorted(sources)
        )
        return F.array(*map(F.max, values))

    conflict_flags = (
        F.array_min(max_per_source(name)) < F.max(name) for name in MEASURE_COLUMNS
    )
    return combined_df.groupBy(*READING_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in MEASURE_COLUMNS),
        utc_date("ts").alias("date"),
        F.array_join(max_per_source("source"), ",").alias("sources"),
        F.greatest(F.lit(False), *conflict_flags).alias("has_conflict"),
    )

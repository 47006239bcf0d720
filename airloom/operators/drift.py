"""Measure distribution drift between the live feed and historical readings."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.measures import is_finite
from airloom.operators.joins import join_null_safe
from airloom.operators.slicing import Slices
from airloom.schemas import MEASURE_COLUMNS
from airloom.session import session_settings
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize

# Sized so a task can sort a slice and buffer its largest window partition without spilling.
COUNTS_PER_SLICE = 500_000

_GROUP_KEYS = ["scope", "region", "measure"]
_SIDES = ("history", "feed")


def _count_values(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count occurrences of each finite value in the history and feed, per region and overall."""
    history_long_df, feed_long_df = (
        df.unpivot("region", list(MEASURE_COLUMNS), "measure", "value").withColumn(
            "side", F.lit(side)
        )
        for side, df in zip(_SIDES, (history, feed))
    )
    scope = F.when(F.grouping("region") == 1, "all").otherwise("region")
    group_cols = ["measure", "value"]
    return (
        history_long_df.union(feed_long_df)
        .filter(is_finite(F.col("value")))
        .groupingSets([group_cols, [*group_cols, "region"]], *group_cols, "region")
        .agg(
            scope.alias("scope"),
            *(F.count_if(F.col("side") == s).alias(s) for s in _SIDES),
        )
    )


def _get_aggregation_settings(history: DataFrame, feed: DataFrame) -> dict[str, str]:
    """Return settings that size map and reduce tasks to about ``COUNTS_PER_SLICE`` values each.

    Cardinality within a region is high, so a task keeps aggregation state for most values it reads.
    """
    num_partitions = math.ceil(
        (history.count() + feed.count()) * len(MEASURE_COLUMNS) / COUNTS_PER_SLICE
    )
    if num_partitions <= history.sparkSession.sparkContext.defaultParallelism:
        return {}
    return {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(num_partitions),
        # AQE coalesces partitions by compressed size, which is a fraction of their in-memory size.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _aggregate_totals(counts: DataFrame) -> DataFrame:
    default_rows = [("all", measure, 0, 0) for measure in MEASURE_COLUMNS]
    schema = "scope string, measure string, history long, feed long"
    defaults_df = create_small_dataframe(counts.sparkSession, default_rows, schema)
    means = (
        F.try_divide(F.sum(F.col(side) * F.col("value")), F.sum(side))
        for side in _SIDES
    )
    return (
        counts.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in _SIDES),
            *(mean.alias(f"{side}_mean") for side, mean in zip(_SIDES, means)),
        )
        .filter((F.col("scope") == "all") | (F.col("feed_count") > 0))
    )


def _empirical_cdf(side: str) -> Column:
    """Return the fraction of values in ``side`` that are at or below the current row's value."""
    earlier_count, running_count, slice_count, later_count = (
        F.col(f"{prefix}_{side}") for prefix in ("earlier", "running", "slice", "later")
    )
    return F.try_divide(
        earlier_count + running_count, earlier_count + slice_count + later_count
    )


def _compute_ks_distances(counts: DataFrame) -> DataFrame:
    """Compute the maximum CDF difference per group. Each slice emits only one row per group."""
    slices = Slices(counts, _GROUP_KEYS, ["value"], max_rows=COUNTS_PER_SLICE)
    running_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_cols = {
        f"running_{side}": F.sum(side).over(running_window) for side in _SIDES
    }
    slice_cols = {f"slice_{side}": F.sum(side).over(slice_window) for side in _SIDES}
    earlier_cols = {f"earlier_{side}": F.col(side) for side in _SIDES}
    later_cols = {f"later_{side}": F.col(side) for side in _SIDES}
    sums_df = slices.distribute(counts).withColumns(running_cols | slice_cols)
    sums_df = slices.with_outside_sums(
        sums_df, counts, _GROUP_KEYS, earlier_cols, later_cols
    )
    history_cdf, feed_cdf = map(_empirical_cdf, _SIDES)
    return sums_df.groupBy(*_GROUP_KEYS).agg(
        F.max(F.abs(history_cdf - feed_cdf)).alias("ks_distance")
    )


def drift_report(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Report history and feed counts, means and exact Kolmogorov-Smirnov distance per measure,
    overall and for each region in the feed. The distance is null if either side has no values.

    Values are pre-aggregated before the shuffle and cumulative counts are computed in slices, so
    neither a large region nor the overall result is bottlenecked on a single task.
    """
    # Materialize the feed so that counting its rows does not parse it a second time.
    feed = materialize(feed.select("region", *MEASURE_COLUMNS), "feed")
    with session_settings(
        history.sparkSession, _get_aggregation_settings(history, feed)
    ):
        counts = materialize(_count_values(history, feed), "value-counts")
    return join_null_safe(
        _aggregate_totals(counts), _compute_ks_distances(counts), _GROUP_KEYS, "left"
    )

"""Streaming upserts that keep tables up to date, however late a line arrives.

Without a watermark, Spark's state would grow unbounded, so the stored table serves as the state.
Each batch is aggregated and appended under its batch ID. The cost is proportional to the batch
size, and replaying a batch is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import hour_start
from airloom.functions.measures import two_decimals
from airloom.operators.reshape import measure_values
from airloom.schemas import MEASURE_COLUMNS, METRIC_TO_COLUMN, READING_KEY_COLUMNS
from airloom.sinks.versioned import AggregateTable
from airloom.sources.feed import parse_lines
from airloom.sources.tables import get_schema_ddl
from airloom.streaming.runtime import Stream, for_each_batch


def _build_upsert_stream(
    updates: DataFrame,
    folder: str,
    aggregate: Callable[[DataFrame], DataFrame],
    *output_cols: Column | str,
) -> Stream:
    table = AggregateTable(
        updates.sparkSession, f"{folder}/table", get_schema_ddl(updates), aggregate
    )
    checkpoint = f"{folder}/checkpoint"
    return for_each_batch(
        updates, table.add, checkpoint, lambda: table.read().select(*output_cols)
    )


def upsert_readings(lines: DataFrame, folder: str) -> Stream:
    """Upsert wide-format readings with each metric's maximum value and the source line count."""
    updates = (
        parse_lines(lines)
        .dropna(subset="ts")
        .withColumns(measure_values())
        .select(
            *READING_KEY_COLUMNS,
            *MEASURE_COLUMNS,
            F.lit(1).cast("long").alias("line_count"),
        )
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*READING_KEY_COLUMNS).agg(
            *(F.max(measure).alias(measure) for measure in MEASURE_COLUMNS),
            F.sum("line_count").alias("line_count"),
        )

    return _build_upsert_stream(updates, folder, aggregate, "*")


def hourly_averages(lines: DataFrame, folder: str) -> Stream:
    """Maintain the hourly mean of each metric per region, stored as sums and counts."""
    measures = measure_values()
    sum_count_cols = {f"sum_{name}": value for name, value in measures.items()} | {
        f"count_{name}": value.isNotNull().cast("long")
        for name, value in measures.items()
    }
    updates = (
        parse_lines(lines)
        .filter(F.col("metric").isin(*METRIC_TO_COLUMN))
        .dropna(subset=["ts", "value"])
        .withColumns({**sum_count_cols, "hour_start": hour_start("ts")})
        .select("region", "hour_start", *sum_count_cols)
    )

    output_exprs = {
        "value_count": sum(F.col(f"count_{name}") for name in MEASURE_COLUMNS)
    } | {
        f"hourly_{name}": two_decimals(F.try_divide(f"sum_{name}", f"count_{name}"))
        for name in MEASURE_COLUMNS
    }

    def aggregate(df: DataFrame) -> DataFrame:
        by_region_hour = df.groupBy("region", "hour_start")
        return by_region_hour.agg(*(F.sum(name).alias(name) for name in sum_count_cols))

    output_cols = (expr.alias(name) for name, expr in output_exprs.items())
    return _build_upsert_stream(
        updates, folder, aggregate, "region", "hour_start", *output_cols
    )

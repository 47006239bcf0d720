"""Streaming air quality monitoring: PM2.5 spike alerts and 24-hour sliding averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import add_hours
from airloom.functions.measures import is_spike
from airloom.functions.statistics import has_variation
from airloom.sinks.versioned import VersionedTable
from airloom.sources.feed import extract_pm25_readings
from airloom.sources.tables import get_schema_ddl
from airloom.streaming.ingest import WATERMARK_MINUTES
from airloom.streaming.runtime import Stream, append_to_files, for_each_batch

# Spark's watermark starts at the Unix epoch. Shift event times forward so no window ends before it.
_SHIFT_HOURS = 2000 * 365 * 24


def spike_alerts(lines: DataFrame, folder: str) -> Stream:
    """Append one alert per timestamp, region and value, in the batch where it first appears.

    A line may be redelivered at any time, so the state retains one key per alert. On a stream,
    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas an aggregation
    combines them map-side. A spike counts as new while it has appeared in only one batch.
    """
    spikes_df = extract_pm25_readings(lines).filter(is_spike(F.col("pm2_5")))
    alerts_table = VersionedTable(
        lines.sparkSession, f"{folder}/alerts", get_schema_ddl(spikes_df)
    )
    new_spikes_df = (
        spikes_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*spikes_df.columns)
        .agg(has_variation(F.col("batch_time")).alias("is_known"))
        .filter(~F.col("is_known"))
        .drop("is_known")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if alerts_table.has(batch_id):
            # Spark commits a batch's state only after all its rows are consumed, even on replay.
            batch_df.count()
        alerts_table.commit(batch_df, batch_id)

    return for_each_batch(
        new_spikes_df,
        process_batch,
        f"{folder}/checkpoint",
        alerts_table.read_all,
        "update",
    )


def sliding_day_averages(
    lines: DataFrame, folder: str, watermark_minutes: int = WATERMARK_MINUTES
) -> Stream:
    """Append each region's mean PM2.5 over 24-hour windows that slide hourly.

    A window is emitted once it closes. A late line still counts toward its remaining open windows.
    """
    averages_df = (
        extract_pm25_readings(lines)
        .withColumn("ts", add_hours("ts", _SHIFT_HOURS))
        .withWatermark("ts", f"{watermark_minutes} minutes")
        .groupBy("region", F.window("ts", "24 hours", "1 hour"))
        .agg(F.count("*").alias("value_count"), F.avg("pm2_5").alias("avg_pm25_24h"))
        .select(
            "region",
            add_hours("window.start", -_SHIFT_HOURS).alias("window_start"),
            add_hours("window.end", -_SHIFT_HOURS).alias("window_end"),
            "value_count",
            "avg_pm25_24h",
        )
    )
    return append_to_files(averages_df, f"{folder}/averages", f"{folder}/checkpoint")

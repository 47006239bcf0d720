"""Incrementally maintain one streaming view of the feed."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import main
from airloom.sources.tables import read_table
from airloom.streaming import alerts, regions, upserts
from airloom.streaming.backlog import LineSource
from airloom.streaming.cleaning import clean_with_history
from airloom.streaming.late_lines import late_line_report
from airloom.streaming.silence import silence_alerts

View = Literal[
    "readings",
    "hourly-averages",
    "day-averages",
    "spike-alerts",
    "silence-alerts",
    "region-status",
    "trend-features",
    "late-lines",
    "cleaned-lines",
]

_LINE_ONLY_VIEWS = {
    "readings": upserts.upsert_readings,
    "hourly-averages": upserts.hourly_averages,
    "day-averages": alerts.sliding_day_averages,
    "spike-alerts": alerts.spike_alerts,
    "silence-alerts": silence_alerts,
    "region-status": regions.region_status,
    "trend-features": regions.trend_features,
    "late-lines": late_line_report,
}


def run(
    spark: SparkSession,
    view: View,
    source: str,
    output: str,
    history: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update VIEW in OUTPUT/VIEW, resuming from the checkpoint there, and return it.

    readings         wide-format readings; late lines can still fill in or increase values
    hourly-averages  each region's hourly mean of every metric
    day-averages     each region's 24-hour PM2.5 mean, sliding hourly, emitted on window close
    spike-alerts     one alert per PM2.5 spike
    silence-alerts   when each region stopped and resumed reporting
    region-status    each region's latest PM2.5, category and 24-reading mean
    trend-features   lag, rate of change and rising flag of each new point
    late-lines       counts of the lines that ingestion drops; the lines are kept for backfill
    cleaned-lines    values cleaned using statistics from HISTORY, a Parquet table of readings

    See stream-ingest for SOURCE, FILES_PER_BATCH and EVERY.
    """
    view_path = f"{output}/{view}"
    feed = LineSource(spark, source, view_path, files_per_batch)
    if view in _LINE_ONLY_VIEWS:
        return feed.run(_LINE_ONLY_VIEWS[view](feed.lines, view_path), every)
    if history is None:
        raise ValueError(f"The view {view} needs a history")
    history_df = read_table(spark, history, schemas.READINGS_SCHEMA)
    return feed.run(clean_with_history(feed.lines, view_path, history_df), every)


if __name__ == "__main__":
    main(run)

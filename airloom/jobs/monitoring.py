"""Run the end-to-end pipeline, from station exports to dashboard data."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting.tuning import TuningGrid
from airloom.jobs import (
    dashboard_export,
    feature_engineering,
    forecast_training,
    station_prepare,
    stream_ingest,
    trend_analysis,
)
from airloom.jobs.command import FileFormat, main
from airloom.storage import FileSystemClient

logger = logging.getLogger(__name__)


def _fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of files under ``path`` without opening them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def run(
    spark: SparkSession,
    exports: str,
    output: str,
    region: str | None = None,
    lines_per_file: int = 1_000_000,
    file_format: FileFormat = "csv",
    files_per_batch: int = 1_000,
    *,
    grid: TuningGrid = TuningGrid(),
) -> DataFrame:
    """Run the stages prepare, ingest, features, trends, forecast and dashboard.

    Each stage reads upstream output and writes to a subdirectory of OUTPUT named after the stage.
    It then writes a completion marker to OUTPUT/finished; a restarted job resumes from the first
    stage without one. A marker from different exports or options raises an error, so use a new
    OUTPUT when they change. Prepared files are streamed in event-time order, so no line is late.
    Returns the dashboard data, with predictions on the held-out rows.
    """
    features_path = f"{output}/features/features"
    format_options = {"input_format": file_format, "file_format": file_format}

    stages = {
        "prepare": lambda stage_output: station_prepare.run(
            spark, exports, stage_output, region, lines_per_file
        ),
        "ingest": lambda stage_output: stream_ingest.run(
            spark,
            f"{output}/prepare/pending",
            stage_output,
            file_format,
            files_per_batch=files_per_batch,
        ),
        "features": lambda stage_output: feature_engineering.run(
            spark, f"{output}/ingest/readings", stage_output, **format_options
        ),
        "trends": lambda stage_output: trend_analysis.run(
            spark, features_path, stage_output, **format_options
        ),
        "forecast": lambda stage_output: forecast_training.run(
            spark, features_path, stage_output, file_format, overwrite=True, grid=grid
        ),
        "dashboard": lambda stage_output: dashboard_export.run(
            spark,
            features_path,
            stage_output,
            f"{output}/forecast/predictions",
            **format_options,
        ),
    }
    run_fingerprint = json.dumps(
        {
            "exports": _fingerprint_files(spark, exports),
            "region": region,
            "file_format": file_format,
        }
    )
    fs = FileSystemClient(spark, output)
    should_run = False
    for name, run_stage in stages.items():
        marker_path = f"{output}/finished/{name}"
        marker_exists = fs.exists(marker_path)
        if marker_exists and fs.read_text(marker_path) != run_fingerprint:
            raise ValueError(
                f"{output} was made from other exports or with other options"
            )
        should_run = should_run or not marker_exists
        if should_run:
            logger.info("Running stage %s", name)
            run_stage(f"{output}/{name}")
        if not marker_exists:
            fs.write_text(marker_path, run_fingerprint)
    return dashboard_export.read_dashboard(spark, f"{output}/dashboard", file_format)


if __name__ == "__main__":
    main(run)

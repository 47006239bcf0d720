"""Backfill wide-format readings from the archive."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.functions.clock import utc_date
from airloom.jobs.archive_fetch import fetch_from_manifest
from airloom.jobs.command import FileFormat, main
from airloom.operators.reshape import pivot
from airloom.sources.archive import ArchiveLayout
from airloom.sources.tables import read_table


def run(
    spark: SparkSession,
    manifest: str,
    archive: str,
    output: str,
    manifest_format: FileFormat = "parquet",
    archive_layout: ArchiveLayout = "table",
) -> DataFrame:
    """Write the requested years to OUTPUT/readings, with one row per timestamp and region.

    The job is idempotent, and duplicate requests, uploads and lines do not affect the result.
    It writes the same reports as archive-fetch.
    """
    fetch_result = fetch_from_manifest(
        spark, manifest, archive, manifest_format, archive_layout
    )
    readings_df = pivot(fetch_result.lines).withColumn("date", utc_date("ts"))
    # Sorting enables data skipping via Parquet statistics and avoids years of daily partitions.
    fetch_result.deliver(readings_df.sortWithinPartitions("ts"), "readings", output)
    return read_table(spark, f"{output}/readings", schemas.DATED_READINGS_SCHEMA)


if __name__ == "__main__":
    main(run)

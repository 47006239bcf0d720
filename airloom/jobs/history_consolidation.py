"""Consolidate readings from all sources into one history table."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import main
from airloom.operators.merging import merge_sources
from airloom.operators.reshape import measure_values
from airloom.sinks.files import overwrite_and_read_back
from airloom.sources import manifest as manifest_source
from airloom.sources.archive import ArchiveTable, fetch_objects
from airloom.sources.feed import parse_lines
from airloom.sources.reading_files import parse_committed_readings
from airloom.sources.stations import parse_valid_readings
from airloom.sources.tables import read_file_table, read_table


def run(
    spark: SparkSession,
    output: str,
    manifest: str | None = None,
    archive: str | None = None,
    feed: str | None = None,
    files: str | None = None,
    readings: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Overwrite and return OUTPUT/history, a Parquet table with one row per timestamp and region.

    The inputs are Parquet tables, and at least one is required: the ARCHIVE with its MANIFEST, FEED
    lines, a stream's reading FILES, stored READINGS, and the lines of station EXPORTS. Each row
    lists its sources and flags conflicts between them. Feature engineering can read the table
    directly.
    """
    if (manifest is None) != (archive is None):
        raise ValueError("An archive and its manifest go together")
    sources = {}
    if archive:
        requests = manifest_source.requests(
            manifest_source.read_manifest(spark, manifest)
        )
        lines_df = fetch_objects(ArchiveTable(spark, archive), requests).lines()
        sources["archive"] = lines_df.withColumns(measure_values())
    if feed:
        lines_df = parse_lines(read_table(spark, feed, schemas.SENSOR_LINES_SCHEMA))
        sources["feed"] = lines_df.withColumns(measure_values())
    if files:
        sources["files"] = parse_committed_readings(
            read_file_table(spark, files, schemas.READING_FILES_SCHEMA)
        )
    if readings:
        sources["readings"] = read_table(spark, readings, schemas.READINGS_SCHEMA)
    if exports:
        sources["station"] = parse_valid_readings(
            read_table(spark, exports, schemas.STATION_LINES_SCHEMA)
        )
    if not sources:
        raise ValueError("Give at least one source of readings")
    return overwrite_and_read_back(
        merge_sources(sources).sortWithinPartitions("ts"), f"{output}/history"
    )


if __name__ == "__main__":
    main(run)

"""Load the archive locations and years listed in the manifest into a landing table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import FileFormat, main
from airloom.session import run_concurrently
from airloom.sinks.files import write_table, write_tables
from airloom.sources import manifest as manifest_source
from airloom.sources.archive import (
    ArchiveLayout,
    empty_prefixes,
    fetch_objects,
    open_archive,
)
from airloom.sources.tables import read_table

LANDING_SCHEMA = (
    f"object_key string, location_id string, year int, {schemas.LONG_READINGS_SCHEMA}"
)


class FetchResult(NamedTuple):
    """Lines fetched from the archive, plus reports on the inputs that produced no lines."""

    lines: DataFrame
    reports: dict[str, DataFrame]

    def deliver(self, df: DataFrame, name: str, output: str) -> None:
        """Overwrite the Parquet table ``{output}/{name}`` and the CSV reports under ``output``."""
        write_tasks = [
            lambda: write_table(df, f"{output}/{name}"),
            lambda: write_tables(self.reports, output, "csv"),
        ]
        run_concurrently(df.sparkSession, write_tasks)


def fetch_from_manifest(
    spark: SparkSession,
    manifest: str,
    archive: str,
    manifest_format: FileFormat,
    archive_layout: ArchiveLayout,
) -> FetchResult:
    """Fetch and decompress the archive objects that match the manifest."""
    manifest_df = manifest_source.read_manifest(spark, manifest, manifest_format)
    requests = manifest_source.requests(manifest_df)
    store = open_archive(spark, archive, archive_layout)
    fetched = fetch_objects(store, requests)
    reports = {
        "skipped_manifest_rows": manifest_source.get_invalid_rows(manifest_df),
        "empty_prefixes": empty_prefixes(store, requests),
        "damaged_objects": fetched.damaged(),
    }
    return FetchResult(fetched.lines(), reports)


def run(
    spark: SparkSession,
    manifest: str,
    archive: str,
    output: str,
    manifest_format: FileFormat = "parquet",
    archive_layout: ArchiveLayout = "table",
) -> DataFrame:
    """Decompress the requested objects into the table OUTPUT/landing and return their lines.

    ARCHIVE is a Parquet table of objects, or the bucket or directory containing records/csv.gz.
    Invalid manifest rows, empty prefixes and corrupt objects are reported as CSV under OUTPUT
    and do not fail the job. A rerun overwrites all outputs, so no object is duplicated.
    """
    fetch_result = fetch_from_manifest(
        spark, manifest, archive, manifest_format, archive_layout
    )
    fetch_result.deliver(fetch_result.lines, "landing", output)
    return read_table(spark, f"{output}/landing", LANDING_SCHEMA)


if __name__ == "__main__":
    main(run)

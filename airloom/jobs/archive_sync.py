"""Incrementally sync a landing table with a manifest that changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.jobs.archive_fetch import LANDING_SCHEMA
from airloom.jobs.command import FileFormat, main
from airloom.sinks.files import write_tables
from airloom.sinks.versioned import VersionedTable
from airloom.sources import manifest as manifest_source
from airloom.sources.archive import (
    OBJECT_COLUMNS,
    ArchiveLayout,
    DecompressedObjects,
    fetch_objects,
    open_archive,
)

LEDGER_SCHEMA = (
    "object_key string, location_id string, year int, sync_no int, status string, "
    "line_count bigint, first_ts timestamp, last_ts timestamp"
)


def _build_ledger_entries(
    fetched: DecompressedObjects, landing_df: DataFrame, sync_no: int
) -> DataFrame:
    objects_df = fetched.objects().select(*OBJECT_COLUMNS, "is_damaged")
    return (
        objects_df.unionByName(
            landing_df.select(*OBJECT_COLUMNS, "ts"), allowMissingColumns=True
        )
        .groupBy(*OBJECT_COLUMNS)
        .agg(
            F.lit(sync_no).alias("sync_no"),
            F.when(F.max("is_damaged"), "damaged").otherwise("landed").alias("status"),
            F.count_if(F.col("is_damaged").isNull()).alias("line_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def run(
    spark: SparkSession,
    manifest: str,
    archive: str,
    output: str,
    manifest_format: FileFormat = "csv",
    archive_layout: ArchiveLayout = "table",
) -> DataFrame:
    """Append the requested objects that are not yet in OUTPUT/ledger to OUTPUT/landing.

    Returns the ledger, which has one row per processed object, whether loaded or corrupt. These
    objects are never reprocessed, and loaded data is retained even if it is no longer requested.
    Skipped manifest rows and corrupt objects are reported as CSV. See archive-fetch for ARCHIVE.
    """
    landing = VersionedTable(spark, f"{output}/landing", LANDING_SCHEMA)
    ledger = VersionedTable(spark, f"{output}/ledger", LEDGER_SCHEMA)
    manifest_df = manifest_source.read_manifest(spark, manifest, manifest_format)
    store = open_archive(spark, archive, archive_layout)
    fetched = fetch_objects(
        store, manifest_source.requests(manifest_df), known=ledger.read_all()
    )

    # The ledger write is the commit point; lines from an interrupted sync are overwritten.
    sync_no = (ledger.latest_version() or 0) + 1
    landing.replace(fetched.lines(), sync_no)
    ledger.commit(
        _build_ledger_entries(fetched, landing.read_version(sync_no), sync_no), sync_no
    )
    reports = {
        "skipped_manifest_rows": manifest_source.get_invalid_rows(manifest_df),
        "damaged_objects": ledger.read_all()
        .filter(F.col("status") == "damaged")
        .select(*OBJECT_COLUMNS),
    }
    write_tables(reports, output, "csv")
    return ledger.read_all()


if __name__ == "__main__":
    main(run)

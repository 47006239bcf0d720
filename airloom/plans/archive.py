"""Queries on the location manifest and the compressed archive."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import archive_backfill, archive_fetch
from airloom.plans.common_sql import trim_sql
from airloom.sinks.files import write_table
from airloom.sources import archive, manifest
from airloom.sources.tables import load, table_path
from airloom.storage import create_scratch_dir


def _table_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "location_manifest"), table_path(
        data_dir, "archive_objects"
    )


def _open_archive_table(spark: SparkSession, data_dir: str) -> archive.ArchiveTable:
    return archive.ArchiveTable(spark, table_path(data_dir, "archive_objects"))


def manifest_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the manifest into archive prefixes and write skipped rows to a report."""
    manifest_df = load(spark, data_dir, "location_manifest")
    report_path = f"{create_scratch_dir(spark, 'manifest')}/skipped_manifest_rows"
    write_table(manifest.get_invalid_rows(manifest_df), report_path, "csv")
    return manifest.expand_manifest(manifest_df)


MANIFEST_PREFIXES_SQL = rf"""
WITH ranges AS (
    SELECT country, location_id, {trim_sql("start_year")} AS low, {trim_sql("end_year")} AS high
    FROM location_manifest WHERE location_id <> ''),
years AS (
    SELECT country, location_id,
        CAST(unnest(generate_series(TRY_CAST(low AS INT), TRY_CAST(high AS INT))) AS INT) AS year
    FROM ranges WHERE regexp_full_match(low, '\d{{1,4}}') AND regexp_full_match(high, '\d{{1,4}}'))
SELECT *, 'records/csv.gz/locationid=' || location_id || '/year=' || year || '/' AS prefix
FROM years
"""


def archive_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested archive objects, skipping corrupt ones, and return the landed lines."""
    return archive_fetch.run(
        spark, *_table_paths(data_dir), create_scratch_dir(spark, "archive")
    )


def archive_backfill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requested archive data and return it as wide-format readings."""
    return archive_backfill.run(
        spark, *_table_paths(data_dir), create_scratch_dir(spark, "backfill")
    )


def archive_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archive coverage and corrupt objects for each requested location and year."""
    requests_df = manifest.requests(load(spark, data_dir, "location_manifest"))
    return archive.build_coverage_report(
        _open_archive_table(spark, data_dir), requests_df
    )


def archive_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize archived PM2.5 and the number of reporting locations by country and year."""
    manifest_df = load(spark, data_dir, "location_manifest")
    return archive.summarize_by_country(
        _open_archive_table(spark, data_dir), manifest_df
    )

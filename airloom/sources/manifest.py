"""The location manifest: a manually maintained list of archive locations and years to fetch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.parsing import null_if_empty
from airloom.schemas import LOCATION_MANIFEST_SCHEMA
from airloom.sources.tables import read_csv_by_name, read_table
from airloom.storage import materialize

# Archive partition path for a location and year.
PREFIX_FORMAT = "records/csv.gz/locationid=%s/year=%d/"


def read_manifest(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a manifest. CSVs are edited manually, so any column order or line ending is accepted."""
    if file_format == "csv":
        return read_csv_by_name(spark, path, LOCATION_MANIFEST_SCHEMA, lineSep=None)
    return read_table(spark, path, LOCATION_MANIFEST_SCHEMA, file_format)


def _parse_year(column_name: str) -> Column:
    return F.regexp_extract(column_name, r"^\s*(\d{1,4})\s*\z", 1).try_cast("int")


def _rejection_reason() -> Column:
    start = _parse_year("start_year")
    end = _parse_year("end_year")
    return (
        F.when(null_if_empty(F.col("location_id")).isNull(), "no_location")
        .when(start.isNull() | end.isNull(), "bad_year")
        .when(start > end, "reversed_years")
    )


def get_invalid_rows(manifest_df: DataFrame) -> DataFrame:
    """Return the invalid manifest rows with their rejection ``reason``."""
    return manifest_df.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def expand_manifest(manifest_df: DataFrame) -> DataFrame:
    """Explode valid rows to one row per year in their inclusive range, with the archive prefix."""
    years = F.explode(F.sequence(_parse_year("start_year"), _parse_year("end_year")))
    return (
        manifest_df.filter(_rejection_reason().isNull())
        .select("country", "location_id", years.alias("year"))
        .withColumn("prefix", F.format_string(PREFIX_FORMAT, "location_id", "year"))
    )


def requests(manifest_df: DataFrame) -> DataFrame:
    """Return the distinct requested ``location_id``, ``year`` and ``prefix`` combinations.

    Spark cannot estimate the size of the exploded ranges. The result is materialized so the
    planner can use its actual size to choose between broadcasting it and shuffling the archive.
    """
    return materialize(
        expand_manifest(manifest_df).drop("country").distinct(), "requests"
    )

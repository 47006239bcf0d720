"""Batch writers for directories of CSV or Parquet files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from airloom.session import run_concurrently
from airloom.sources.tables import read_table, get_schema_ddl

# Multiline CSV is not splittable, so each file is read by one task regardless of its size.
ROWS_PER_CSV_FILE = 500_000
# Roughly a spreadsheet's row limit. Larger tables are read programmatically, so gzip is fine.
MAX_UNCOMPRESSED_ROWS = 1_000_000

# Spark's defaults would trim whitespace from region names and truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "maxRecordsPerFile": str(ROWS_PER_CSV_FILE),
    },
}
# Parquet is always compressed, but the default codec has a lower compression ratio than zstd.
_COMPRESSION_OPTIONS = {
    "csv": {"compression": "gzip", "zlib.compress.level": "FIVE"},
    "parquet": {"compression": "zstd"},
}


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    overwrite: bool = True,
    compress: bool = False,
) -> None:
    """Write rows to ``path``. If it exists, overwrite it, or fail when ``overwrite`` is false."""
    writer = rows.write.format(file_format).options(
        **WRITE_OPTIONS.get(file_format, {})
    )
    if compress:
        writer = writer.options(**_COMPRESSION_OPTIONS.get(file_format, {}))
    writer.mode("overwrite" if overwrite else "errorifexists").save(path)


def overwrite_and_read_back(
    rows: DataFrame, path: str, file_format: str = "parquet", compress: bool = False
) -> DataFrame:
    """Overwrite ``path`` with the rows and return a DataFrame that reads the written files."""
    write_table(rows, path, file_format, compress=compress)
    return read_table(rows.sparkSession, path, get_schema_ddl(rows), file_format)


def write_tables(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    file_format: str,
    compress: bool = False,
) -> None:
    """Write the tables concurrently, each to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = (
        partial(write_table, df, f"{output_dir}/{name}", file_format, compress=compress)
        for name, df in tables.items()
    )
    run_concurrently(spark, write_actions)


def build_date_partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by ``date`` that drops all existing partitions on overwrite.

    Rebalancing produces one file for a small partition and splits a large one across tasks.
    """
    writer = rows.hint("rebalance", "date").write.partitionBy("date")
    return writer.option("partitionOverwriteMode", "static")


def write_partitioned_by_date(rows: DataFrame, path: str) -> None:
    """Overwrite a Parquet table partitioned by ``date``."""
    build_date_partitioned_writer(rows).mode("overwrite").parquet(path)


def range_partition(
    rows: DataFrame, *sort_cols: Column | str, partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``sort_cols`` without sorting within partitions.

    Unlike ``orderBy``, this lets rows with equal keys span several partitions. Ties are broken by
    the input partition ID, which is stable across task retries.
    """
    partition_keys = (*sort_cols, "_origin")
    repartition_args = (
        partition_keys if partitions is None else (partitions, *partition_keys)
    )
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(*repartition_args).drop("_origin")


def sort_for_write(
    rows: DataFrame, *sort_cols: Column | str, partitions: int | None = None
) -> DataFrame:
    """Sort rows so that the output is globally ordered when part files are read in name order."""
    return range_partition(
        rows, *sort_cols, partitions=partitions
    ).sortWithinPartitions(*sort_cols)

"""Compact a streaming run's small CSV files into one table."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import schemas
from airloom.functions.clock import utc_date
from airloom.jobs.command import main
from airloom.session import run_concurrently
from airloom.sinks.files import write_partitioned_by_date, write_table
from airloom.sources.reading_files import parse_committed_readings, read_output_folder
from airloom.sources.tables import read_file_table, read_table


def run(
    spark: SparkSession,
    files: str,
    output: str,
    layout: Literal["table", "folder"] = "table",
) -> DataFrame:
    """Overwrite OUTPUT/readings, a Parquet table partitioned by date, and return it.

    FILES is a Parquet table of reading files, or a stream's output directory. Uncommitted files
    are ignored. Lines without a valid timestamp are written to OUTPUT/quarantine.
    """
    if layout == "folder":
        lines_df = parse_committed_readings(read_output_folder(spark, files))
    else:
        lines_df = parse_committed_readings(
            read_file_table(spark, files, schemas.READING_FILES_SCHEMA)
        )
    has_timestamp = F.col("ts").isNotNull()
    readings_df = (
        lines_df.filter(has_timestamp)
        .drop("file_id", "line")
        .withColumn("date", utc_date("ts"))
    )
    quarantine_df = lines_df.filter(~has_timestamp).select("file_id", "line")
    run_concurrently(
        spark,
        [
            lambda: write_partitioned_by_date(readings_df, f"{output}/readings"),
            lambda: write_table(quarantine_df, f"{output}/quarantine"),
        ],
    )
    return read_table(spark, f"{output}/readings", schemas.DATED_READINGS_SCHEMA)


if __name__ == "__main__":
    main(run)

"""Convert station exports into small files of sensor lines for streaming ingestion."""

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import main
from airloom.sinks.files import write_table
from airloom.sinks.line_files import LINES_PER_FILE, write_line_files
from airloom.sources import stations
from airloom.sources.feed import parse_lines
from airloom.sources.line_files import list_files, read_files
from airloom.sources.tables import read_table
from airloom.storage import FileSystemClient


def run(
    spark: SparkSession,
    exports: str,
    output: str,
    region: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Write three sensor lines per complete export line to OUTPUT/pending and return them parsed.

    EXPORTS is a Parquet table of station lines or, if REGION is set, that region's export files.
    Files missing a required column are listed in OUTPUT/rejected_files. Rerunning the job
    overwrites both directories.
    """
    if region is None:
        lines = read_table(spark, exports, schemas.STATION_LINES_SCHEMA)
    else:
        lines = stations.read_export_files(spark, exports, region)
    write_line_files(
        stations.parse_valid_readings(lines), f"{output}/pending", lines_per_file
    )
    write_table(stations.rejected_files(lines), f"{output}/rejected_files", "csv")
    pending_uri = FileSystemClient(spark, output).uri(f"{output}/pending")
    files_df = list_files(spark, pending_uri).repartition(
        spark.sparkContext.defaultParallelism
    )
    return parse_lines(read_files(files_df, pending_uri).select("line")).drop("line")


if __name__ == "__main__":
    main(run)

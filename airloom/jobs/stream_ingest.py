"""Ingest the live feed into a wide-format readings table."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs.command import FileFormat, main
from airloom.streaming.backlog import LineSource
from airloom.streaming.ingest import WATERMARK_MINUTES, ingest


def run(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: FileFormat = "csv",
    watermark_minutes: int = WATERMARK_MINUTES,
    files_per_batch: int | None = None,
    every: str | None = None,
    number_batches: bool = False,
) -> DataFrame:
    """Append finalised readings to OUTPUT/readings, resuming from OUTPUT/checkpoint.

    SOURCE is a directory of line files, or tcp://host:port. By default the job processes the
    available data and stops. Set EVERY to a trigger interval, such as "30 seconds", to keep it
    running. Set FILES_PER_BATCH to process a backlog in file path order without holding all of it
    in state. NUMBER_BATCHES adds the written_in column.
    """
    line_source = LineSource(spark, source, output, files_per_batch)
    stream = ingest(
        line_source.lines, output, file_format, watermark_minutes, number_batches
    )
    return line_source.run(stream, every)


if __name__ == "__main__":
    main(run)

"""Ingest pending line files exactly once and archive them."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs.command import main
from airloom.streaming.handoff import FILES_PER_BATCH, ingest_and_archive_files


def run(
    spark: SparkSession,
    pending: str,
    processed: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest the files in PENDING into OUTPUT/raw_lines, then move them to PROCESSED.

    Returns OUTPUT/ledger, which has each file's line counts and time range. The job processes the
    available files and stops, unless EVERY sets a trigger interval such as "30 seconds".
    """
    return ingest_and_archive_files(
        spark, pending, processed, output, files_per_batch
    ).run(every)


if __name__ == "__main__":
    main(run)

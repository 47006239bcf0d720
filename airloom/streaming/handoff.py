"""Ingest line files from a pending directory exactly once, then archive them."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airloom.functions.parsing import is_blank
from airloom.sinks.versioned import VersionedTable
from airloom.sources.feed import parse_lines
from airloom.storage import FileSystemClient
from airloom.streaming.backlog import Backlog
from airloom.streaming.runtime import Stream, for_each_batch
from airloom.task_files import Folder

FILES_PER_BATCH = 2_000

RAW_LINES_SCHEMA = "source_file string, line string"
_FILE_AUDIT_SCHEMA = (
    "source_file string, line_count bigint, untimed_count bigint, "
    "first_ts timestamp, last_ts timestamp"
)


def _build_audit_records(lines: DataFrame) -> DataFrame:
    return (
        parse_lines(lines)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("ts").isNull()).alias("untimed_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _move_files(pending: str, processed: str, files: Iterator[Row]) -> None:
    source = Folder(pending)
    target = Folder(processed)
    for file in files:
        source.move_to(target, file.name)


def ingest_and_archive_files(
    spark: SparkSession,
    pending: str,
    processed: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> Stream:
    """Append the lines of new files to ``{folder}/raw_lines`` and move the files to ``processed``.

    The result is an audit table with one row per file that had a non-blank line. Executors move
    the files after their batch is committed, and a replayed batch only finishes outstanding moves.
    Spark's built-in ``cleanSource`` would leave the last batch's files pending until more arrive.
    File names must not be reused.
    """
    backlog = Backlog(spark, pending, f"{folder}/queue", files_per_batch)
    move_files = partial(
        _move_files, backlog.uri, FileSystemClient(spark, processed).uri(processed)
    )
    raw_table = VersionedTable(spark, f"{folder}/raw_lines", RAW_LINES_SCHEMA)
    audit_table = VersionedTable(spark, f"{folder}/ledger", _FILE_AUDIT_SCHEMA)

    def process_batch(names_df: DataFrame, batch_id: int) -> None:
        raw_table.commit(
            backlog.read(names_df).filter(~is_blank(F.col("line"))), batch_id
        )
        audit_table.commit(
            _build_audit_records(raw_table.read_version(batch_id)), batch_id
        )
        names_df.foreachPartition(move_files)

    stream = for_each_batch(
        backlog.names(), process_batch, f"{folder}/checkpoint", audit_table.read_all
    )
    return stream.fed_by(backlog.enqueue)

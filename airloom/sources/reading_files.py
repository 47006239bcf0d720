"""Read and audit the small CSV files, committed or uncommitted, written by a streaming run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.parsing import (
    null_if_empty,
    parse_instant,
    parse_number,
    expand_fields_once,
    split_lines,
)
from airloom.operators.joins import join_null_safe
from airloom.schemas import MEASURE_COLUMNS


def read_output_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stream's CSV output directory as ``schemas.READING_FILES_SCHEMA``, plus ``file_name``.

    Reading the directory directly uses its commit log, while a glob matches every file.
    Zero-byte files are skipped.
    """
    file_name = F.col("_metadata.file_name").alias("file_name")
    committed_df = spark.read.text(folder, wholetext=True).select(
        file_name, F.lit(True).alias("listed")
    )
    all_files_df = spark.read.text(f"{folder}/*.csv", wholetext=True).select(
        file_name, "value"
    )
    return all_files_df.join(committed_df, "file_name", "left").select(
        F.xxhash64("file_name").alias("file_id"),
        F.col("listed").isNotNull().alias("is_committed"),
        F.col("value").alias("csv_text"),
        "file_name",
    )


def _data_lines() -> Column:
    return split_lines(F.get(F.split("csv_text", "\n", 2), 1))


def _get_committed_lines(files_df: DataFrame) -> DataFrame:
    return files_df.filter("is_committed").select(
        "file_id", F.explode(_data_lines()).alias("line")
    )


def parse_committed_readings(files_df: DataFrame) -> DataFrame:
    """Parse the data lines of committed files into typed columns. Unparsable values become null."""
    ts, region, *measures = (
        F.get("fields", position) for position in range(2 + len(MEASURE_COLUMNS))
    )
    parsed_fields = expand_fields_once(
        ts=parse_instant(ts),
        region=null_if_empty(region),
        **{name: parse_number(text) for name, text in zip(MEASURE_COLUMNS, measures)},
    )
    lines_df = _get_committed_lines(files_df).withColumn("fields", F.split("line", ","))
    return lines_df.select("file_id", "line", parsed_fields)


def audit_uncommitted(files_df: DataFrame) -> DataFrame:
    """Classify each uncommitted file as empty, redundant or orphan.

    An orphan contains lines that are not in any committed file. Both sides are deduplicated before
    the join, so a frequently repeated line is matched only once.
    """
    committed_df = (
        _get_committed_lines(files_df)
        .select("line")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    uncommitted_df = (
        files_df.filter(~F.col("is_committed"))
        .select("file_id", F.explode_outer(_data_lines()).alias("line"))
        .groupBy("file_id", "line")
        .agg(F.count("line").alias("copies"))
    )
    unmatched_count = F.when(F.col("is_known"), 0).otherwise(F.col("copies"))
    status = (
        F.when(F.col("line_count") == 0, "empty")
        .when(F.col("unmatched_count") == 0, "redundant")
        .otherwise("orphan")
    )
    return (
        join_null_safe(uncommitted_df, committed_df, ["line"], "left")
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(unmatched_count).alias("unmatched_count"),
        )
        .withColumn("status", status)
    )

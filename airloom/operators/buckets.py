"""Range-bucketed tables that can be joined and sorted without a shuffle.

Joins and sorts each shuffle full rows, which take four times as much space as they do in Parquet.
Co-bucketed tables can be joined without a shuffle. Since the buckets cover consecutive sort key
ranges, sorting within each bucket then produces a globally sorted result.
"""

import uuid
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.operators.slicing import (
    ROWS_PER_SLICE,
    ROWS_PER_SLICE_SETTING,
    SLICE,
    Slices,
)
from airloom.session import session_settings
from airloom.storage import materialize, create_scratch_dir

BUCKET = "_bucket"
_TABLE = "_table"
_TASK = "_task"
# Total across all tables. A task sorts one bucket from each table at once and should not spill.
ROWS_PER_BUCKET = 1_000_000
_SAMPLED_KEYS_PER_BUCKET = 10_000
_FILES_PER_TASK = 32

_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(_FILES_PER_TASK)}
_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Ensure that a plan reading BUCKET assigns bucket N to task N, even with additional join keys.
_READ_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.requireAllClusterKeysForDistribution": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_bucketed_tables(
    tables: Sequence[DataFrame], sort_cols: Sequence[str]
) -> list[DataFrame] | None:
    """Write the tables with a BUCKET column so each task reads the same key range from all of them.

    Joins and aggregations on the results avoid a shuffle if their keys include BUCKET.
    Returns None if a hot key would overfill a bucket; only a shuffle can redistribute that skew.

    Each table is scanned twice: to sample keys for the bucket boundaries, and to write all rows.
    """
    rows_per_slice = int(
        tables[0].sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE))
    )
    rows_per_bucket = min(rows_per_slice, ROWS_PER_BUCKET)
    fraction = min(1.0, _SAMPLED_KEYS_PER_BUCKET / rows_per_bucket)
    keys_df = _sample_keys(tables, sort_cols, fraction)
    slices = Slices(keys_df, [], sort_cols, max_rows=rows_per_bucket * fraction)
    if slices.is_crowded:
        return None
    bucket_expr = _map_slice_to_bucket(keys_df.sparkSession, slices.count)
    reader_session = _create_reader_session(keys_df.sparkSession)

    def write_table(table_index: int, df: DataFrame) -> DataFrame:
        needs_repartition = _has_high_write_fanout(
            keys_df.filter(F.col(_TABLE) == table_index), slices
        )
        sliced_df = slices.distribute(df) if needs_repartition else slices.locate(df)
        return _write_buckets(
            sliced_df.withColumn(BUCKET, bucket_expr).drop(SLICE),
            slices.count,
            reader_session,
        )

    return [write_table(table_index, df) for table_index, df in enumerate(tables)]


def sort_within_buckets(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows from ``write_bucketed_tables`` so that part file names follow the global order.

    BUCKET is included in the sort before it is dropped, as Spark ignores bucketing if it is pruned.
    """
    return df.sortWithinPartitions(*sort_cols, BUCKET).drop(BUCKET)


def _sample_keys(
    tables: Sequence[DataFrame], sort_cols: Sequence[str], fraction: float
) -> DataFrame:
    """Materialize a sample of sort keys, tagged with their table index and input partition ID."""
    samples = (
        df.select(*sort_cols)
        .sample(fraction=fraction, seed=0)
        .withColumns({_TABLE: F.lit(table_index), _TASK: F.spark_partition_id()})
        for table_index, df in enumerate(tables)
    )
    return materialize(reduce(DataFrame.union, samples), "bucket-keys")


def _map_slice_to_bucket(spark: SparkSession, count: int) -> Column:
    """Map slice N to a value that hashes to bucket N, since Spark assigns buckets by hash."""
    bucket_keys_df = (
        spark.range(64 * count)
        .groupBy(F.pmod(F.hash("id"), F.lit(count)))
        .agg(F.min("id"))
    )
    key_by_bucket = dict(bucket_keys_df.collect())
    keys_csv = F.lit(
        ",".join(str(key_by_bucket[bucket_id]) for bucket_id in range(count))
    )
    return F.get(F.split(keys_csv, ",").cast("array<bigint>"), F.col(SLICE))


def _has_high_write_fanout(keys_df: DataFrame, slices: Slices) -> bool:
    """Return whether keys are so poorly clustered that tasks would write too many files each."""
    if slices.count <= _FILES_PER_TASK:
        return False
    task_slices_df = slices.locate(keys_df).select(_TASK, SLICE).distinct()
    file_count, task_count = task_slices_df.agg(
        F.count("*"), F.count_distinct(_TASK)
    ).first()
    return file_count > _FILES_PER_TASK * task_count


def _create_reader_session(spark: SparkSession) -> SparkSession:
    """Create an isolated copy of ``spark`` so other jobs cannot reset order-preserving settings."""
    reader_session = spark.newSession()
    initial_conf = reader_session.conf.getAll
    for key, value in (spark.conf.getAll | _READ_SETTINGS).items():
        if initial_conf.get(key) != value:
            # Application-level settings are immutable and already apply to every session.
            with suppress(AnalysisException):
                reader_session.conf.set(key, value)
    return reader_session


def _write_buckets(
    df: DataFrame, count: int, reader_session: SparkSession
) -> DataFrame:
    """Write a bucketed table to a scratch directory, keeping it in the catalog only to load it."""
    spark = df.sparkSession
    table_name = f"spark_catalog.default.airloom_{uuid.uuid4().hex}"
    writer = (
        df.write.format("parquet").options(**_WRITE_OPTIONS).bucketBy(count, BUCKET)
    )
    try:
        with session_settings(spark, _WRITE_SETTINGS):
            writer.saveAsTable(
                table_name, path=f"{create_scratch_dir(spark, 'buckets')}/rows"
            )
        return reader_session.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

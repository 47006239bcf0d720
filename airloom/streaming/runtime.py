"""Run streaming queries, either once over the available data or indefinitely."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from airloom.session import session_settings
from airloom.sinks.files import WRITE_OPTIONS
from airloom.sources.tables import read_table, get_schema_ddl
from airloom.storage import FileSystemClient

logger = logging.getLogger(__name__)

# Use RocksDB to keep state on disk instead of the heap, and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without this, Spark drops late rows using the previous batch's watermark, unless an empty batch
# ran in between. Whether a line counts as late would then depend on the feed's arrival rate.
_WATERMARK_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# Spark's fixed defaults for these would launch hundreds of tasks per batch on any size of cluster.
_PARALLELISM_SETTING_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
# On a local file system, the default checkpoint file manager spawns several processes per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Stream:
    """A streaming query that is ready to start, with a callable that reads its output."""

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]
    look_for_input: Callable[[], None] = lambda: None

    def fed_by(self, poll_source: Callable[[], None]) -> "Stream":
        """Return a copy with a polling callback, for sources that must be polled explicitly."""
        return replace(self, look_for_input=poll_source)

    def start(self, interval: str = "0 seconds") -> StreamingQuery:
        """Run in the background until stopped, with a processing-time trigger of ``interval``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> list[StreamingQueryProgress]:
        """Process all new data since the checkpoint, stop, and return recent batch progress."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query.recentProgress

    def run(self, every: str | None = None) -> DataFrame:
        """Process the available data and return the result, or keep running if ``every`` is set."""
        if every:
            self._keep_running(every)
        elif dropped_count := count_dropped_late_rows(self.catch_up()):
            logger.warning("The watermark dropped %d late rows", dropped_count)
        return self.result()

    def _keep_running(self, interval: str) -> None:
        epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
            "interval"
        )
        poll_seconds = (
            self.spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0]
        )
        query = self.start(interval)
        try:
            while not query.awaitTermination(max(poll_seconds, 1)):
                self.look_for_input()
        finally:
            query.stop()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        self.look_for_input()
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        defaults = _STATE_SETTINGS | dict.fromkeys(
            _PARALLELISM_SETTING_KEYS, parallelism
        )
        if FileSystemClient(self.spark, self.checkpoint).is_local:
            defaults |= _LOCAL_CHECKPOINT_SETTINGS
        missing_conf = {
            key: defaults[key] for key in defaults if not self.spark.conf.get(key, None)
        }
        with session_settings(self.spark, missing_conf | _WATERMARK_SETTINGS):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint
            )


def append_to_files(
    df: DataFrame, path: str, checkpoint: str, file_format: str = "parquet"
) -> Stream:
    """Append rows exactly once to a file sink, whose commit log hides uncommitted files."""
    spark = df.sparkSession
    schema = get_schema_ddl(df)
    options = WRITE_OPTIONS.get(file_format, {})
    writer = df.writeStream.format(file_format).options(path=path, **options)
    return Stream(
        spark, writer, checkpoint, lambda: read_table(spark, path, schema, file_format)
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
) -> Stream:
    """Build a stream that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    The callback must be idempotent, since a batch can be replayed after a restart.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return Stream(df.sparkSession, writer, checkpoint, read_result)


def count_dropped_late_rows(progress_reports: list[StreamingQueryProgress]) -> int:
    """Count the rows dropped by the watermark, measured after map-side aggregation by key."""
    operators = (
        operator
        for progress in progress_reports
        for operator in progress.stateOperators
    )
    return sum(operator.numRowsDroppedByWatermark for operator in operators)

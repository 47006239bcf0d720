"""Replay a stored feed through a streaming query in its original delivery order."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.sinks.line_files import write_lines_by_name
from airloom.sinks.versioned import VersionedTable
from airloom.storage import FileSystemClient, create_scratch_dir
from airloom.streaming.runtime import Stream

# Keep row groups small for parallelism: each is parsed by a single task, and a delivery often
# spans only one or two files.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2**20)}


class FeedReplay:
    """Exposes stored sensor lines as the streaming DataFrame ``lines``, one delivery at a time."""

    def __init__(self, sensor_lines: DataFrame):
        spark = sensor_lines.sparkSession
        scratch_dir = create_scratch_dir(spark, "replay")
        self._files = FileSystemClient(spark, scratch_dir)
        self._waiting = f"{scratch_dir}/waiting"
        self._inbox = f"{scratch_dir}/inbox"
        self._files.make_folder(self._inbox)
        staged = sensor_lines.withColumn("part", F.col("delivery"))
        staged.write.partitionBy("part").options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            self._waiting
        )
        reader = spark.readStream.schema(sensor_lines.schema)
        self.lines = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliveries(self) -> Iterator[int]:
        """Move each delivery into the source directory in ascending order and yield its number."""
        paths = self._files.find(self._waiting, "part=*")
        for delivery, path in sorted(
            (int(path.rpartition("=")[2]), path) for path in paths
        ):
            self._files.move(path, f"{self._inbox}/delivery-{delivery}")
            yield delivery

    def run_with_restarts(
        self, stream: Stream, after_stop: Callable[[], None] = lambda: None
    ) -> DataFrame:
        """Run a stream with an append-mode file sink, stopping it after each delivery.

        The stream restarts from its checkpoint each time, and once more at the end. Returns the
        committed rows, with ``written_after`` set to the delivery after which each first appeared.
        """
        log_dir = create_scratch_dir(stream.spark, "sightings")
        file_log = VersionedTable(
            stream.spark, log_dir, "file_name string, written_after int"
        )
        for delivery in self.deliveries():
            stream.catch_up()
            committed_files = stream.result().select("_metadata.file_name").distinct()
            new_files = committed_files.join(file_log.read_all(), "file_name", "anti")
            file_log.commit(new_files.withColumn("written_after", F.lit(delivery)))
            after_stop()
        stream.catch_up()
        result_df = stream.result().select("*", "_metadata.file_name")
        return result_df.join(file_log.read_all(), "file_name", "left").drop(
            "file_name"
        )


def replay(
    sensor_lines: DataFrame, build_stream: Callable[[DataFrame, str], Stream]
) -> DataFrame:
    """Replay a stored feed through ``build_stream(lines, folder)`` and return the stream's output.

    Each delivery is fully processed before the next one arrives.
    """
    feed = FeedReplay(sensor_lines)
    stream = build_stream(
        feed.lines, create_scratch_dir(sensor_lines.sparkSession, "stream")
    )
    query = stream.start()
    try:
        for _ in feed.deliveries():
            query.processAllAvailable()
        # An empty feed skips the loop, so this call is needed to let its query finish starting.
        query.processAllAvailable()
    finally:
        query.stop()
    return stream.result()


def restore_files(sensor_lines: DataFrame, output_dir: str) -> None:
    """Write a stored feed back to text, with one ``file_no=N`` directory per source file.

    These are nested under a few ``group=N`` directories, which tasks can list in parallel. A file
    whose lines span several partitions is restored as one part file per partition.
    """
    parallelism = sensor_lines.sparkSession.sparkContext.defaultParallelism
    lines = sensor_lines.select(
        "file_no", "line", F.spark_partition_id().alias("origin")
    )
    partitioned = lines.repartition(
        max(parallelism, lines.rdd.getNumPartitions()), "file_no", "origin"
    )
    name_col = F.concat_ws("", F.lit("file_no="), "file_no", F.lit("/part")).alias(
        "name"
    )
    write_lines_by_name(
        partitioned.sortWithinPartitions("file_no").select(name_col, "line"),
        output_dir,
        "group",
    )

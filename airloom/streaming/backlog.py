"""Stream a directory in file name order, in micro-batches of bounded size.

Spark's ``maxFilesPerTrigger`` selects files by modification time. Files written concurrently then
arrive out of order, the watermark jumps ahead, and most lines are dropped as late. Here the source
is instead a queue of *manifests*, each listing the files of one batch. Spark processes one manifest
at a time, exactly once, and executors read the files it lists.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.operators.slicing import Slices
from airloom.sources.feed import UNLIMITED_FILE_AGE_OPTIONS, stream_lines
from airloom.sources.line_files import list_files, read_files
from airloom.storage import FileSystemClient
from airloom.streaming.runtime import Stream


def _write_batch_manifests(
    names_df: DataFrame, files_per_batch: int, folder: str
) -> None:
    """Write one manifest of sorted file names per ``batch=N`` partition, on the executors."""
    slices = Slices(names_df, [], ["name"])
    numbered_df = slices.distribute(names_df).withColumn(
        "place", F.row_number().over(slices.window)
    )
    numbered_df = slices.with_outside_sums(
        numbered_df, names_df, [], {"ahead": F.lit(1)}
    )
    batch_index = F.floor((F.col("ahead") + F.col("place") - 1) / files_per_batch)
    batched_df = numbered_df.withColumn("batch", batch_index).repartition("batch")
    entries_df = batched_df.sortWithinPartitions("batch", "name").select(
        "batch", F.url_encode("name")
    )
    entries_df.write.partitionBy("batch").options(maxRecordsPerFile=0).text(
        folder, compression="none"
    )


class Backlog:
    """Queue files from ``pending_dir`` as manifests in ``queue_dir``. Names must not be reused."""

    def __init__(
        self,
        spark: SparkSession,
        pending_dir: str,
        queue_dir: str,
        files_per_batch: int,
    ):
        if files_per_batch < 1:
            raise ValueError("files_per_batch must be at least 1")
        source_fs = FileSystemClient(spark, pending_dir)
        if not source_fs.exists(pending_dir):
            raise FileNotFoundError(f"There is no folder {pending_dir}")
        self._spark = spark
        self._queue = queue_dir
        self._files_per_batch = files_per_batch
        self.uri = source_fs.uri(pending_dir)
        self._lists = FileSystemClient(spark, queue_dir)
        self._lists.make_folder(queue_dir)

    def enqueue(self) -> None:
        """Write manifests for files that are not yet queued. No files are lost if interrupted."""
        all_files_df = list_files(self._spark, self.uri)
        queued_df = self._spark.read.text(self._queue)
        new_files_df = all_files_df.join(
            queued_df.select(F.url_decode("value").alias("name")), "name", "anti"
        )
        # Spark ignores underscore-prefixed directories when reading the queue.
        staging_dir = f"{self._queue}/_drafts/{uuid.uuid4().hex}"
        self._lists.make_folder(staging_dir)
        try:
            self._publish(new_files_df, len(queued_df.inputFiles()), staging_dir)
        finally:
            self._lists.remove_folder(staging_dir)

    def _publish(
        self, new_files_df: DataFrame, start_index: int, staging_dir: str
    ) -> None:
        """Stage manifests, then move them to the queue in order, numbered from ``start_index``."""
        # Snapshot the listing: numbering scans it several times, and files may arrive in between.
        new_files_df.write.parquet(f"{staging_dir}/names")
        names_df = self._spark.read.schema(new_files_df.schema).parquet(
            f"{staging_dir}/names"
        )
        if not (file_count := names_df.count()):
            return
        _write_batch_manifests(names_df, self._files_per_batch, f"{staging_dir}/lists")
        for batch_index in range(math.ceil(file_count / self._files_per_batch)):
            (staged_path,) = self._lists.find(
                f"{staging_dir}/lists/batch={batch_index}", "part-*"
            )
            self._lists.set_modified(staged_path, (start_index + batch_index) * 1000)
            self._lists.move(
                staged_path, f"{self._queue}/{start_index + batch_index:012}"
            )

    def names(self) -> DataFrame:
        """Stream file names, one manifest per batch, repartitioned across the available cores."""
        manifests_df = self._spark.readStream.options(
            maxFilesPerTrigger=1, **UNLIMITED_FILE_AGE_OPTIONS
        ).text(self._queue)
        num_partitions = min(
            self._files_per_batch, self._spark.sparkContext.defaultParallelism
        )
        return manifests_df.select(F.url_decode("value").alias("name")).repartition(
            num_partitions
        )

    def read(self, names_df: DataFrame) -> DataFrame:
        """Read the listed files, one row per ``line`` with its ``source_file`` URI."""
        return read_files(names_df, self.uri)


class LineSource:
    """Expose a job's source as streaming ``lines`` and run queries built on them.

    With ``files_per_batch``, the source directory is processed as a ``Backlog`` queued under
    ``folder``. Otherwise, each batch processes all available input.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, files_per_batch: int | None
    ):
        fs = FileSystemClient(spark, folder)
        queue_dir = f"{folder}/queue"
        if fs.exists(f"{folder}/checkpoint") and fs.exists(queue_dir) != bool(
            files_per_batch
        ):
            raise ValueError(
                f"The stream in {folder} cannot gain or lose a limit on its files"
            )
        if files_per_batch is None:
            self.lines = stream_lines(spark, source)
            self._look_for_input = lambda: None
        else:
            backlog = Backlog(spark, source, queue_dir, files_per_batch)
            self.lines = backlog.read(backlog.names()).select("line")
            self._look_for_input = backlog.enqueue

    def run(self, stream: Stream, every: str | None = None) -> DataFrame:
        return stream.fed_by(self._look_for_input).run(every)

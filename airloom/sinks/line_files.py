"""Write readings in the feed's input format: small, headerless files of sensor lines."""

import math
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import utc_text
from airloom.operators.reshape import unpivot
from airloom.schemas import METRIC_TO_COLUMN, READING_KEY_COLUMNS
from airloom.sinks.files import sort_for_write
from airloom.storage import FileSystemClient, materialize
from airloom.task_files import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_FILE = 100
FILES_PER_FOLDER = 1000

_LINES_PER_TASK = 10_000_000
# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33
_OVERWRITE_NO_MARKER_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def _zero_pad(number: Column, max_value: int) -> Column:
    return F.lpad(F.floor(number).cast("string"), len(str(max_value)), "0")


def _group_consecutive_lines(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Group consecutive rows with the same name into ``(name, lines)`` pairs."""
    encoded_names = pc.run_end_encode(batch[0])
    line_groups = np.split(
        batch[1].to_numpy(zero_copy_only=False), encoded_names.run_ends.to_numpy()
    )
    return zip(encoded_names.values.to_pylist(), line_groups)


def _write_staging_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging_dir = Folder(uri)
    attempt_id = uuid.uuid4().hex
    for name, groups in groupby(
        chain.from_iterable(map(_group_consecutive_lines, batches)), itemgetter(0)
    ):
        lines = chain.from_iterable(map(itemgetter(1), groups))
        staging_dir.write_lines(f"{attempt_id}/{name}-{attempt_id}.txt", lines)
    if staging_dir.has(attempt_id):
        yield pa.record_batch(
            {"task": [TaskContext.get().partitionId()], "draft": [attempt_id]}
        )


def write_lines_by_name(lines: DataFrame, output_dir: str, partition_name: str) -> None:
    """Write each ``line`` to ``{partition_name}=N/{name}-*.txt``, where N is its partition ID.

    Rows with the same ``name`` must be contiguous. Each task attempt writes to its own hidden
    staging directory, and the successful attempt is committed with a single rename. Spark's writer
    would create, checksum and commit each file separately, which dominates the cost of small files.
    """
    fs = FileSystemClient(lines.sparkSession, output_dir)
    staging_dir = f"{output_dir}/_drafts-{uuid.uuid4().hex}"
    encoded_df = lines.select("name", F.coalesce("line", F.lit("")).cast("binary"))
    write_partition = partial(_write_staging_files, fs.uri(staging_dir))
    fs.make_folder(staging_dir)
    try:
        attempt_by_partition = dict(
            encoded_df.mapInArrow(
                write_partition, "task bigint, draft string"
            ).collect()
        )
        pad_width = len(str(max(attempt_by_partition, default=0)))
        for partition_id, attempt_id in sorted(attempt_by_partition.items()):
            fs.move(
                f"{staging_dir}/{attempt_id}",
                f"{output_dir}/{partition_name}={partition_id:0{pad_width}}",
            )
    finally:
        fs.remove_folder(staging_dir)


def write_line_files(
    readings: DataFrame,
    output_dir: str,
    lines_per_file: int = LINES_PER_FILE,
    files_per_folder: int = FILES_PER_FOLDER,
) -> None:
    """Overwrite ``output_dir`` with text files whose paths sort in timestamp order.

    Each task writes one time range to zero-padded ``range=N/part=N`` subdirectories.
    """
    if lines_per_file < 1 or not 1 <= files_per_folder <= FILES_PER_FOLDER:
        raise ValueError(
            f"A file takes 1 line or more, and a folder 1 to {FILES_PER_FOLDER} files"
        )
    materialized_df = materialize(readings, "line-readings")
    line_count = materialized_df.count() * len(METRIC_TO_COLUMN)
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    file_count = math.ceil(line_count / lines_per_file)
    task_count = max(
        1, min(parallelism, file_count), math.ceil(line_count / _LINES_PER_TASK)
    )

    sorted_df = sort_for_write(
        materialized_df, *READING_KEY_COLUMNS, partitions=task_count
    ).withColumn("ts", utc_text("ts"))
    line = F.concat_ws(",", "ts", F.coalesce("region", F.lit("")), "metric", "value")
    numbered_lines = unpivot(sorted_df).select(
        line.alias("line"),
        (F.monotonically_increasing_id() % 2**_ROW_BITS).alias("line_no"),
    )
    dir_index = _zero_pad(
        F.col("line_no") / (lines_per_file * files_per_folder), file_count
    )
    file_index = _zero_pad(
        F.floor(F.col("line_no") / lines_per_file) % files_per_folder, files_per_folder
    )
    file_prefix = F.concat(F.lit("part="), dir_index, F.lit("/part-"), file_index)
    lines = numbered_lines.select(file_prefix.alias("name"), "line")
    # An empty partitioned write produces no files, so this just clears the output directory.
    empty_writer = lines.limit(0).write.partitionBy("name").mode("overwrite")
    empty_writer.options(**_OVERWRITE_NO_MARKER_OPTIONS).text(output_dir)
    write_lines_by_name(lines, output_dir, "range")
    FileSystemClient(readings.sparkSession, output_dir).write_text(
        f"{output_dir}/_SUCCESS", ""
    )

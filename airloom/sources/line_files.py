"""Distributed listing and reading of directories with many small text files.

Spark's built-in reader would hold every file status on the driver and launch a task per few files.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from airloom.task_files import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAMES_PER_BATCH = 10_000
_CHARACTERS_PER_BATCH = 2 << 20


def _list_top_level(uri: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in batched(Folder(uri).entries(), _NAMES_PER_BATCH):
        yield pa.record_batch([*zip(*entries)], ["name", "is_file"])


def _list_subfolders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    name_groups = (
        [name] if is_file else folder.names(name) for name, is_file in entries
    )
    for names in batched(chain.from_iterable(name_groups), _NAMES_PER_BATCH):
        yield pa.record_batch({"name": names})


def _to_record_batch(chunks: Sequence[tuple[str, list[str]]]) -> pa.RecordBatch:
    uris, lines = map(pa.array, zip(*chunks))
    source_files = uris.take(lines.value_parent_indices())
    return pa.record_batch({"source_file": source_files, "line": lines.flatten()})


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read files into Arrow batches, combining small files to amortize per-batch overhead."""
    folder = Folder(uri)
    buffer = []
    buffered_chars = 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        file_uri = folder.uri(name)
        for lines in folder.read_lines(name):
            buffer.append((file_uri, lines))
            buffered_chars += len(file_uri) * len(lines) + sum(map(len, lines))
            if buffered_chars >= _CHARACTERS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer, buffered_chars = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List files recursively, returning each path relative to ``uri`` in a ``name`` column."""
    return (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(partial(_list_top_level, uri), "name string, is_file boolean")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(partial(_list_subfolders, uri), "name string")
    )


def read_files(names_df: DataFrame, uri: str) -> DataFrame:
    """Read the listed files under ``uri``, one row per ``line`` with its ``source_file`` URI."""
    return names_df.mapInArrow(
        partial(_read_files, uri), "source_file string, line string"
    )

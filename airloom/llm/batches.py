"""Handing rows to Python tasks in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.llm.arrays import mark_run_starts, counts_to_offsets

# Array code needs some tens of bytes per byte of text, and is fastest while that fits in cache.
CHUNK_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Sequence[Sequence]


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it has been chosen.

    A batch is held several times over outside the heap, and with texts Spark's default is reached.
    The setting has to stay, since a result may be computed at any later time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about ``limit`` bytes of a column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(mark_run_starts(counts_to_offsets(sizes)[:-1] // limit))
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a task that yields plain columns in the order of ``schema``."""
    use_small_batches(rows.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = getattr(task, "func", task).__name__
    return rows.mapInArrow(run, struct)


def map_groups(
    groups: GroupedData, task: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """``applyInArrow`` for a task that takes each group, of bounded size, as one batch."""

    def run(group: pa.Table) -> pa.Table:
        return task(pa.concat_batches(group.to_batches()))

    run.__name__ = getattr(task, "func", task).__name__
    return groups.applyInArrow(run, schema)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, borders, content = binary.buffers()
    offsets = np.frombuffer(borders, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_numpy_columns(
    rows: pa.RecordBatch | pa.Table, *columns: str
) -> list[np.ndarray]:
    """Columns without nulls as numpy arrays."""
    return [rows[column].to_numpy(zero_copy_only=False) for column in columns]


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list per count, filled from ``values`` in order."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(sizes: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """One byte string per size, cut from ``data`` in order."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Distributed detection of candidate duplicate hashes, exchanging only a few bytes per hash.

Implements the duplicate detection of Sanders, Schlag and Müller (2013). Hashes are reduced to
fingerprints in a range just wide enough to keep collisions rare, and each *owner* is responsible
for one subrange. Every partition sends its sorted, Golomb-coded fingerprints to their owners and
receives one bit per fingerprint in reply. The rows themselves are not shuffled: in a second scan,
each task reads its partition's replies from shared storage.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airloom.llm.arrays import (
    mark_run_starts,
    counts_to_offsets,
    find_in_sorted,
    concat_ranges,
)
from airloom.llm.batches import (
    Columns,
    to_binary_array,
    map_batches,
    map_groups,
    iter_chunks,
    to_utf8_buffers,
)
from airloom.llm.golomb import MAX_VALUE, decode, encode
from airloom.storage import FileSystemClient, create_scratch_dir
from airloom.task_files import Folder

FINGERPRINTS_PER_OWNER = 1_000_000
FALSE_POSITIVE_RATE = 1 / 256

_CODING_CHUNK_SIZE = 1 << 18

Hasher = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """The storage location of an exchange's messages and replies, and its range partitioning."""

    folder: str
    owners: int
    range_per_owner: int

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        total_range = np.uint64(self.owners * self.range_per_owner)
        return (hashes.view(np.uint64) % total_range).view(np.int64)

    def _mail(self, subdir: str) -> pa.Table:
        folder = Folder(self.folder)
        partition_dir = f"{subdir}/sender={TaskContext.get().partitionId()}"
        if not folder.has(partition_dir):
            return pa.table({"owner": [], "body": []})
        table = pq.read_table(
            folder.path(partition_dir), filesystem=folder.system, use_threads=False
        )
        return table.sort_by("owner")

    def suspect_test(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate that flags hashes that may occur more than once in the table.

        Must be called inside a Spark task. A fingerprint counts as unique only if this partition
        sent it and its owner saw it once. Rows that have changed partition since the exchange can
        cause extra false positives, but no false negatives.
        """
        messages = self._mail("messages").append_column(
            "bitmap", self._mail("replies")["body"]
        )
        unique_chunks = [np.empty(0, np.int64)]
        for chunk in iter_chunks(messages.to_batches(), "body"):
            values, counts = decode(chunk["body"])
            values += np.repeat(
                chunk["owner"].to_numpy() * self.range_per_owner, counts
            )
            is_duplicate = np.unpackbits(to_utf8_buffers(chunk["bitmap"])[0])[
                _bitmap_layout(counts)[1]
            ]
            unique_chunks.append(values[is_duplicate == 0])
        unique_fingerprints = np.concatenate(unique_chunks)
        return (
            lambda hashes: find_in_sorted(
                unique_fingerprints, self.fingerprints(hashes)
            )
            < 0
        )


def _bitmap_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each message's bitmap size in bytes and each fingerprint's bit offset in the
    concatenated bitmaps."""
    sizes = (counts + 7) // 8
    return sizes, concat_ranges(8 * counts_to_offsets(sizes)[:-1], counts)


def _sort_and_cap_duplicates(values: np.ndarray) -> np.ndarray:
    """Sort in place and return at most two copies of each value, enough to detect a duplicate."""
    values.sort()
    return np.concatenate([values[:2], values[2:][values[2:] != values[:-2]]])


def _send(
    exchange: Exchange, hasher: Hasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    batch_values = (
        _sort_and_cap_duplicates(exchange.fingerprints(hashes))
        for hashes in hasher(batches)
    )
    values = _sort_and_cap_duplicates(
        np.concatenate([np.empty(0, np.int64), *batch_values])
    )
    range_size = exchange.range_per_owner
    sender = TaskContext.get().partitionId()
    for chunk in np.split(
        values,
        np.searchsorted(
            values, values[::_CODING_CHUNK_SIZE] // range_size * range_size
        ),
    ):
        owners, counts = np.unique(chunk // range_size, return_counts=True)
        yield np.full(len(owners), sender), owners, encode(chunk % range_size, counts)


def _build_replies(messages: pa.RecordBatch) -> pa.Table:
    values, counts = decode(messages["body"])
    sorted_values, (sizes, bit_offsets) = np.sort(values), _bitmap_layout(counts)
    is_duplicate = np.zeros(8 * sizes.sum(), bool)
    is_duplicate[bit_offsets] = (
        find_in_sorted(sorted_values[~mark_run_starts(sorted_values)], values) >= 0
    )
    bitmaps = to_binary_array(sizes, np.packbits(is_duplicate))
    return pa.table(messages.drop_columns("body").append_column("body", bitmaps))


def exchange_fingerprints(
    df: DataFrame,
    hasher: Hasher,
    expected_count: int,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> Exchange:
    """Run the exchange for the 64-bit hashes that ``hasher`` produces for each partition.

    ``expected_count`` estimates the total number of hashes; its accuracy affects only the false
    positive rate. A sender holds its own partition's fingerprints in memory, and an owner holds
    about FINGERPRINTS_PER_OWNER. Each partition sends any given fingerprint at most twice.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "fingerprints")
    num_owners = max(
        spark.sparkContext.defaultParallelism, expected_count // FINGERPRINTS_PER_OWNER
    )
    total_range = min(max(expected_count, 1) / false_positive_rate, MAX_VALUE)
    exchange = Exchange(
        FileSystemClient(spark, scratch_dir).uri(scratch_dir),
        num_owners,
        math.ceil(total_range / num_owners),
    )

    schema = "sender int, owner long, body binary"
    messages = map_batches(df, partial(_send, exchange, hasher), schema)
    messages.write.partitionBy("sender").parquet(f"{scratch_dir}/messages")
    stored_messages = spark.read.schema(schema).parquet(f"{scratch_dir}/messages")
    replies = map_groups(stored_messages.groupBy("owner"), _build_replies, schema)
    replies.repartition("sender").write.partitionBy("sender").parquet(
        f"{scratch_dir}/replies"
    )
    return exchange

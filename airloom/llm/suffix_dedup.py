"""Substring deduplication using a suffix array partitioned into independent buckets.

Only the first ``width`` bytes of a suffix, its *window*, determine whether it is a duplicate. Each
window has an *anchor* (minimizer): its short substring with the smallest hash. Equal windows have
the same anchor, so the suffix array can be built one bucket per anchor. Adjacent windows usually
share an anchor and are shuffled together as a *run*, and a run with a unique anchor need not be
shuffled at all. Buckets are ordered by deep-shallow sorting on the raw bytes: hashes only
determine which bucket a suffix is sorted in.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.arrays import (
    ByteReader,
    mark_run_starts,
    mix,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
    sums,
)
from airloom.llm.batches import (
    Columns,
    to_binary_array,
    to_list_array,
    map_batches,
    to_numpy_columns,
    iter_chunks,
    to_struct_array,
    to_utf8_buffers,
)
from airloom.llm.deep_shallow import rank_suffixes
from airloom.llm.documents import id_column
from airloom.llm.fingerprints import Exchange, exchange_fingerprints
from airloom.storage import materialize

MIN_REPEAT_BYTES = 100
RUNS_PER_BUCKET = 2048

_WINDOWS_PER_CHUNK = 1 << 16
_CHUNKS_PER_SORT = 8
_BLOCK_BYTES = 16 << 20
_RUNS_PER_BATCH = 8192
# A row with null content is a span that is already known to be a duplicate.
_RUNS_SCHEMA = (
    "doc_id long, start long, end long, bucket long, lead long, content binary"
)
_SPANS_SCHEMA = "doc_id long, start long, end long"


class _Runs(NamedTuple):
    """Runs in a block of texts. ``lead`` is the offset of the anchor from the start of its run."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Runs":
        return _Runs(*(column[selection] for column in self))


def _anchor_bytes(width: int) -> int:
    return 1 << max(width // 4, 1).bit_length()


def _find_anchors(data: np.ndarray, begin: int, width: int) -> tuple[np.ndarray, ...]:
    """Return where the anchor changes in a chunk of windows, and its new position and hash."""
    hashes = data[begin : begin + _WINDOWS_PER_CHUNK + width - 1].astype(np.uint64)
    hashed_bytes = 1
    multipliers = iter(mix(np.arange(64)) | np.uint64(1))
    while hashed_bytes < _anchor_bytes(width):
        hashes = hashes[:-hashed_bytes] * next(multipliers) + hashes[hashed_bytes:]
        hashed_bytes *= 2
    # Pack the position into the low bits so that hash ties resolve to the leftmost position.
    min_keys = (hashes * next(multipliers)) & np.uint64(0xFFFFFFFF00000000)
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    num_candidates = width - hashed_bytes + 1
    num_compared = 1
    while step := min(num_compared, num_candidates - num_compared):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_compared += step
    starts = np.flatnonzero(mark_run_starts(min_keys))
    positions = min_keys[starts].view(np.int64) & 0xFFFFFFFF
    return begin + starts, begin + positions, mix(hashes[positions]).view(np.int64)


def _iter_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[_Runs]:
    """Yield bounded batches of runs covering every window that lies within a single text."""
    num_windows = len(data) - width + 1
    stride = _WINDOWS_PER_CHUNK * _CHUNKS_PER_SORT
    text_boundaries = np.concatenate([offsets, offsets - width + 1])
    for begin in range(0, num_windows, stride):
        end = min(begin + stride, num_windows)
        chunks = (
            _find_anchors(data, pos, width)
            for pos in range(begin, end, _WINDOWS_PER_CHUNK)
        )
        change_points, positions, hashes = map(np.concatenate, zip(*chunks))
        boundaries = np.sort(np.append(change_points, text_boundaries.clip(begin, end)))
        starts = boundaries[mark_run_starts(boundaries) & (boundaries < end)]
        anchor_idx = np.searchsorted(change_points, starts, "right") - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        sizes = np.diff(starts, append=end) + width - 1
        runs = _Runs(
            rows, starts, sizes, positions[anchor_idx] - starts, hashes[anchor_idx]
        )
        yield runs.take(starts + width <= offsets[rows + 1])


def _iter_anchor_hashes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for block in iter_chunks(batches, limit=_BLOCK_BYTES):
        yield from (
            runs.bucket for runs in _iter_runs(*to_utf8_buffers(block["text"]), width)
        )


def _find_first_and_duplicate_suffixes(
    ranks: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each rank's earliest suffix and a mask of its later occurrences."""
    is_earliest = np.ones(len(ranks), bool)
    for values in (doc_ids, starts):
        min_by_rank = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(min_by_rank, ranks[is_earliest], values[is_earliest])
        is_earliest &= values == min_by_rank[ranks]
    first_idx = np.full(len(ranks), -1)
    first_idx[ranks[is_earliest]] = np.flatnonzero(is_earliest)
    return np.sort(first_idx[first_idx >= 0]), ~is_earliest


def _merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text."""
    order = np.lexsort((starts, text_ids))
    text_ids = text_ids[order]
    starts = starts[order]
    ends = ends[order]
    text_offsets = np.cumsum(mark_run_starts(text_ids)) << 32
    running_max_end = np.maximum.accumulate(ends + text_offsets)
    first_idx = np.flatnonzero(
        starts + text_offsets > np.append(-1, running_max_end)[:-1]
    )
    return text_ids[first_idx], starts[first_idx], np.maximum.reduceat(ends, first_idx)


def _extract_block_runs(
    block: pa.RecordBatch, width: int, is_candidate
) -> Iterator[Columns]:
    data, offsets = to_utf8_buffers(block["text"])
    reader, (doc_ids,) = ByteReader(data), to_numpy_columns(block, "doc_id")
    dup_spans = []

    def deduplicate_runs(runs: _Runs) -> _Runs:
        ids = doc_ids[runs.row]
        starts = runs.start - offsets[runs.row]
        ranks = rank_suffixes(
            reader, runs.start, runs.size, runs.bucket << 24 | runs.size
        )
        first_idx, is_dup = _find_first_and_duplicate_suffixes(ranks, ids, starts)
        dup_spans.append(
            _merge_spans(ids[is_dup], starts[is_dup], (starts + runs.size)[is_dup])
        )
        return runs.take(first_idx)

    candidates = [
        deduplicate_runs(runs.take(is_candidate(runs.bucket)))
        for runs in _iter_runs(data, offsets, width)
    ]
    if not candidates:
        return
    distinct_runs = deduplicate_runs(_Runs(*map(np.concatenate, zip(*candidates))))
    for batch_start in range(0, len(distinct_runs.row), _RUNS_PER_BATCH):
        runs = distinct_runs.take(slice(batch_start, batch_start + _RUNS_PER_BATCH))
        content = to_binary_array(runs.size, data[concat_ranges(runs.start, runs.size)])
        starts = runs.start - offsets[runs.row]
        yield doc_ids[
            runs.row
        ], starts, starts + runs.size, runs.bucket, runs.lead, content
    span_columns = list(map(np.concatenate, zip(*dup_spans)))
    yield span_columns + [pa.nulls(len(span_columns[0]))] * 3


def _find_candidate_runs(
    exchange: Exchange, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield runs whose anchor repeats. Duplicate runs within a block are emitted as spans only."""
    is_candidate = exchange.suspect_test()
    for block in iter_chunks(batches, limit=_BLOCK_BYTES):
        yield from _extract_block_runs(block, width, is_candidate)


def _split_runs(runs: DataFrame, width: int, bin_size: int) -> DataFrame:
    """Split runs into segments in which the anchor's offset in the window varies by less than
    ``bin_size``, and bucket each segment by all the bytes that such windows have in common.
    """
    lead = F.col("lead")
    last_window = F.length("content") - width
    bins = F.sequence(
        F.floor((lead - last_window) / bin_size), F.floor(lead / bin_size)
    )
    key_start = lead - F.col("cell") * bin_size
    first = F.greatest(key_start - bin_size + 1, F.lit(0))
    last = F.least(key_start, last_window)
    return runs.withColumn("cell", F.explode(bins)).select(
        "doc_id",
        (F.col("start") + first).alias("start"),
        (F.col("start") + last + width).alias("end"),
        F.xxhash64(
            "cell", F.substring("content", key_start + 1, width - bin_size + 1)
        ).alias("bucket"),
        (lead - first).alias("lead"),
        F.substring("content", first + 1, last - first + width).alias("content"),
    )


def _split_oversized_buckets(runs: DataFrame, width: int, max_runs: int) -> DataFrame:
    """Split buckets until none has more than ``max_runs`` distinct runs.

    A line shared by many documents causes skew: it has one anchor but many contexts. Each split
    adds more context to the bucket key, and the last one uses the whole window.
    """
    finalized, bin_size = [], width
    while bin_size > 1:
        counts = runs.groupBy("bucket").agg(
            F.count_distinct(F.hash("content")).alias("runs")
        )
        skewed = materialize(
            counts.filter(F.col("runs") > max_runs).select("bucket"), "crowded"
        )
        if skewed.isEmpty():
            break
        bin_size = max(bin_size // 8, 1)
        finalized.append(runs.join(skewed, "bucket", "anti"))
        runs = materialize(
            _split_runs(runs.join(skewed, "bucket", "semi"), width, bin_size), "runs"
        )
    return reduce(DataFrame.unionByName, finalized, runs)


def _find_duplicate_windows(runs: pa.RecordBatch, width: int) -> Columns:
    """Sort all windows of complete buckets and return the spans that duplicate an earlier one."""
    (buckets,) = to_numpy_columns(runs, "bucket")
    is_bucket_start = mark_run_starts(buckets)
    runs = runs.filter(~(is_bucket_start & np.roll(is_bucket_start, -1)))
    data, offsets = to_utf8_buffers(runs["content"])
    window_counts = np.diff(offsets) - width + 1
    run_idx = repeat_indices(window_counts)
    pos = concat_ranges(0, window_counts)
    doc_ids, starts, buckets, leads = (
        column[run_idx]
        for column in to_numpy_columns(runs, "doc_id", "start", "bucket", "lead")
    )
    ranks = rank_suffixes(
        ByteReader(data),
        offsets[run_idx] + pos,
        np.full(len(run_idx), width),
        buckets + leads - pos,
    )
    starts += pos
    _, is_dup = _find_first_and_duplicate_suffixes(ranks, doc_ids, starts)
    return _merge_spans(doc_ids[is_dup], starts[is_dup], starts[is_dup] + width)


def _find_duplicates_in_buckets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Find duplicate spans in a stream of runs sorted by bucket.

    Whole runs are ranked first. If two runs are equal, so are all their suffixes, and the later
    run is reported as a single duplicate span.
    """
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        data, offsets = to_utf8_buffers(runs["content"])
        doc_ids, starts, ends, buckets = to_numpy_columns(
            runs, "doc_id", "start", "end", "bucket"
        )
        sizes = ends - starts
        ranks = rank_suffixes(
            ByteReader(data), offsets[:-1], sizes, buckets << 24 | sizes
        )
        first_idx, is_dup = _find_first_and_duplicate_suffixes(ranks, doc_ids, starts)
        yield doc_ids[is_dup], starts[is_dup], ends[is_dup]
        in_last_bucket = buckets[first_idx] == buckets[-1]
        yield _find_duplicate_windows(runs.take(first_idx[~in_last_bucket]), width)
        pending = [runs.take(first_idx[in_last_bucket])]
    yield from (_find_duplicate_windows(runs, width) for runs in pending)


def _find_duplicate_spans(
    texts: DataFrame, width: int, runs_per_bucket: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    estimated_anchors = 2 * total_bytes // (width - _anchor_bytes(width) + 2)
    exchange = exchange_fingerprints(
        texts, partial(_iter_anchor_hashes, width), estimated_anchors
    )
    candidates = map_batches(
        texts, partial(_find_candidate_runs, exchange, width), _RUNS_SCHEMA
    )
    candidates = materialize(candidates, "runs", compression="zstd")
    runs = _split_oversized_buckets(
        candidates.filter(F.col("bucket").isNotNull()), width, runs_per_bucket
    )
    sorted_runs = runs.repartition("bucket").sortWithinPartitions("bucket")
    known_dups = candidates.filter(F.col("bucket").isNull()).select(
        "doc_id", "start", "end"
    )
    return map_batches(
        sorted_runs, partial(_find_duplicates_in_buckets, width), _SPANS_SCHEMA
    ).union(known_dups)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        data, offsets = to_utf8_buffers(chunk["text"])
        sizes, spans = np.diff(offsets), chunk["stretches"].flatten()
        rows = repeat_indices(
            pc.list_value_length(chunk["stretches"]).fill_null(0).to_numpy()
        )
        bounds = (
            np.minimum(bound.to_numpy(), sizes[rows]) for bound in spans.flatten()
        )
        rows, starts, ends = _merge_spans(rows, *bounds)
        split_points = np.column_stack([starts, ends]) + offsets[rows, None]
        lengths = np.diff(split_points.ravel(), prepend=0, append=len(data))
        remaining = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        counts = np.bincount(rows, minlength=len(chunk))
        kept_bytes = to_binary_array(
            sizes - sums(ends - starts, counts_to_offsets(counts)), remaining
        )
        yield chunk["doc_id"], sizes, to_list_array(
            counts, to_struct_array(start=starts, end=ends)
        ), kept_bytes


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    runs_per_bucket: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by doc_id, then by start offset. Matches never cross documents and are
    evaluated against the original input. Returns for every row: doc_id, n_bytes, ``removed``
    (maximal byte ranges, end exclusive), ``kept_bytes``, and those bytes decoded as ``text``, with
    partially removed characters replaced by U+FFFD.

    Nothing is removed from null, empty or short texts. Copies of the same row do not precede each
    other, so they all get the same result. A row with a null id is excluded from matching: it stays
    intact and does not affect other rows. ``runs_per_bucket`` bounds per-task memory and does not
    affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs.select(id_column(), F.col("text").cast("binary").alias("text"))
    spans_by_doc = (
        _find_duplicate_spans(
            texts.filter(F.col("doc_id").isNotNull()), min_bytes, runs_per_bucket
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>"
    texts_with_spans = texts.join(spans_by_doc, "doc_id", "left")
    deduplicated = map_batches(
        texts_with_spans, _remove_spans, f"{schema}, kept_bytes binary"
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )

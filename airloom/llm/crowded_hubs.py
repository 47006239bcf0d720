"""Exact similarity matching for hubs too large for one tile, without an all-pairs comparison.

An oversized hub (candidate group) holds near-duplicates or documents that share a long passage.
Many members are similar enough to collide but fall below the similarity threshold. To prune these
pairs, each document's shingles are sorted by ascending frequency within the hub. A pair's overlap
is bounded by the number of shingles from its first shared one onwards (the positional filter of
Xiao et al., 2008). A document with many unique shingles can therefore match only the few
candidates that share one of its rare shingles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.arrays import repeat_indices, concat_ranges
from airloom.llm.batches import map_groups, to_numpy_columns
from airloom.llm.minhash import MinHash
from airloom.operators.joins import join_null_safe
from airloom.storage import materialize

# Shingle order is estimated from a sample of 1/N of a block. Any order yields the same matches.
_SAMPLES_PER_BLOCK = 8
_SIZE_CLASS_RATIO = 1.03
_MEMBER_COLUMNS = ("doc_id", "label", "weight")


def assign_random_block(n_blocks: Column, *seed: Column) -> Column:
    """Hash each hub member to one of ``n_blocks`` blocks."""
    return F.pmod(F.xxhash64("doc_id", "hub", *seed), n_blocks).cast("int")


def _build_prefix_postings(minhash: MinHash, tile: pa.RecordBatch) -> pa.Table:
    """Build postings for each document's rarest shingles.

    ``reach`` is the size of the largest document that can match if this is the first shared shingle.
    """
    shingles, offsets = minhash.shingle_sets(tile["text"])
    sizes = np.diff(offsets)
    threshold = minhash.exact_similarity
    doc_idx = repeat_indices(sizes)
    size = np.repeat(sizes, sizes)
    hubs, is_sample = (
        values[doc_idx] for values in to_numpy_columns(tile, "hub", "is_sample")
    )
    sample = np.sort(shingles[is_sample])
    frequency = np.searchsorted(sample, shingles, "right") - np.searchsorted(
        sample, shingles
    )
    shingles = shingles[np.lexsort((frequency, doc_idx))].view(np.int64)
    remaining = size - concat_ranges(0, sizes)
    max_size = (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
        - size
    )
    member_cols = {name: tile[name].take(doc_idx) for name in _MEMBER_COLUMNS}
    postings = pa.table(
        {**member_cols, "list": shingles ^ hubs, "size": size, "reach": max_size}
    )
    return postings.filter(~is_sample & (max_size >= remaining))


def _postings(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute prefix postings for each block of each hub.

    A small sample of the hub is replicated to all its blocks so that they agree on shingle order.
    """
    n_blocks = F.col("blocks")
    assigned = members.withColumns(
        {"is_sample": F.lit(False), "block": assign_random_block(n_blocks)}
    )
    sample = (
        members.filter(assign_random_block(n_blocks * _SAMPLES_PER_BLOCK) == 0)
        .withColumn("is_sample", F.lit(True))
        .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks.cast("int") - 1)))
    )
    tiles = assigned.unionByName(sample).select(
        "hub", "block", *_MEMBER_COLUMNS, "is_sample", "text"
    )
    schema = "doc_id long, label long, weight long, list long, size long, reach long"
    return map_groups(
        tiles.groupBy("hub", "block"), partial(_build_prefix_postings, minhash), schema
    )


def _build_sub_hubs(postings: DataFrame) -> DataFrame:
    """Build sub-hubs so that every matching pair with different labels shares at least one.

    The smaller document of a pair is indexed under its size class (``is_host``), and the larger one
    probes that class. Candidate groups that hold the same documents under different shingles are
    usually merged.
    """
    size, max_size = F.col("size"), F.col("reach")
    size_class = F.floor(F.log(_SIZE_CLASS_RATIO, size))
    class_bounds = (
        postings.filter(max_size >= size)
        .groupBy("list", size_class.alias("class"))
        .agg(F.min(size).alias("least"), F.max(max_size).alias("most"))
    )
    candidates = (
        join_null_safe(postings, class_bounds, ["list"], "inner")
        .filter(
            (max_size >= F.col("least")) & size.between(F.col("least"), F.col("most"))
        )
        .withColumn("is_host", (max_size >= size) & (size_class == F.col("class")))
    )
    mixed_label_groups = (
        candidates.groupBy(F.xxhash64("list", "class").alias("meeting"))
        .agg(
            F.xxhash64(F.min(F.xxhash64("doc_id")), F.min("class")).alias("hub"),
            (F.min("label") < F.max("label")).alias("is_unsettled"),
        )
        .filter("is_unsettled")
    )
    keyed_candidates = candidates.withColumn("meeting", F.xxhash64("list", "class"))
    return (
        join_null_safe(keyed_candidates, mixed_label_groups, ["meeting"], "inner")
        .groupBy("hub", *_MEMBER_COLUMNS)
        .agg(F.max("is_host").alias("is_host"))
    )


def build_remaining_tiles(
    members: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return (doc_id, label, block, tile) rows covering all matching pairs with different labels.

    ``members`` has columns hub, blocks, doc_id, label, weight and text. Within a sub-hub, documents
    with the most common label need not be compared with each other, and neither do probe-only
    (non-host) documents. The self-join is skipped for whichever group has the greater weight.
    """
    postings = materialize(_postings(members, minhash), "prefixes")
    sub_hubs = materialize(_build_sub_hubs(postings), "meetings")
    probe_weight = F.when(~F.col("is_host"), F.col("weight")).otherwise(0)
    skipped_weight = F.greatest(F.max("weight"), F.sum("visitors"))
    most_common_label = F.max(F.struct("weight", "label"))["label"]
    block_layout = (
        sub_hubs.groupBy("hub", "label")
        .agg(F.sum("weight").alias("weight"), F.sum(probe_weight).alias("visitors"))
        .groupBy("hub")
        .agg(
            F.when(skipped_weight == F.max("weight"), most_common_label).alias("party"),
            F.ceil(skipped_weight / block_size).cast("int").alias("inner"),
            F.ceil((F.sum("weight") - skipped_weight) / block_size)
            .cast("int")
            .alias("outer"),
        )
    )
    n_inner, n_outer = F.col("inner"), F.col("outer")
    skip_self_join = F.coalesce(F.col("label") == F.col("party"), ~F.col("is_host"))
    other_blocks = F.sequence(
        F.lit(0), F.when(skip_self_join, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile = F.struct("hub", F.least("block", "other"), F.greatest("block", "other"))
    return (
        join_null_safe(sub_hubs, block_layout, ["hub"], "inner")
        .withColumn(
            "block",
            F.when(skip_self_join, n_outer + assign_random_block(n_inner)).otherwise(
                assign_random_block(n_outer)
            ),
        )
        .withColumn("other", F.explode(other_blocks))
        .select("doc_id", "label", "block", tile.alias("tile"))
    )

"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

A document is indexed by its *terms*, the (coordinate, value) pairs of its signature. Two documents
are candidates if enough terms collide, and linked if their full shingle sets confirm the match.

1. Terms that occur once are dropped map-side, along with documents left with too few terms.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Spark computes posting list lengths. Candidates must share one of their rarest terms, the
   *prefix*. Each list is keyed by its most central document, its *hub*, and a document is assigned
   to the hubs of its prefix. The lists of a duplicate cluster mostly share one hub, so a text is
   shuffled only once or twice.
4. A hub's documents are joined in tiles of bounded size, with prefix filtering and skip merging.
5. Links are merged into connected components. For hubs that span several tiles, ``crowded_hubs``
   finds the remaining links.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    iter_chunks,
)
from airloom.llm.components import find_connected_components
from airloom.llm.crowded_hubs import assign_random_block, build_remaining_tiles
from airloom.llm.documents import id_column, text_column, exclude_documents
from airloom.llm.fingerprints import Exchange, exchange_fingerprints
from airloom.llm.minhash import MinHash, link_tile
from airloom.operators.joins import join_null_safe
from airloom.storage import materialize

DOCUMENTS_PER_BLOCK = 512

# A long text counts as several documents, which also bounds a block's size in bytes.
_SHINGLES_PER_WEIGHT = 2048
_FIRST_TILES_PER_BLOCK = 8
_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, terms array<long>, text string"
)


def _iter_lsh_terms(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches):
        yield minhash.terms(*minhash.shingle_sets(chunk["text"])).ravel()


def _compute_sketches(
    minhash: MinHash, exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield every row's shingle count, plus the digest, shared terms and text of candidate rows."""
    may_be_shared = exchange.suspect_test()
    min_collisions = minhash.min_collisions
    for chunk in iter_chunks(batches):
        shingles, offsets = minhash.shingle_sets(chunk["text"])
        terms = minhash.terms(shingles, offsets)
        sizes = np.diff(offsets)
        is_shared = may_be_shared(terms)
        is_shared[is_shared.sum(axis=1) < min_collisions] = False
        counts = np.zeros(len(chunk), np.int64)
        counts[sizes > 0] = is_shared.sum(axis=1)
        digests = [
            hashlib.sha256(shingles[start:end]).digest() if count else None
            for count, start, end in zip(counts, offsets, offsets[1:])
        ]
        texts = chunk["text"].take(pa.array(np.arange(len(chunk)), mask=counts == 0))
        yield chunk["doc_id"], sizes, digests, to_list_array(
            counts, terms[is_shared]
        ), texts


def _build_hub_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (hub, doc_id, weight, best_hub) rows such that every candidate pair shares a hub."""
    # The most central document has the fewest unshared terms. A hash of doc_id breaks ties.
    n_unshared = (minhash.coordinates - F.size("terms")).cast("long")
    hub_key = F.shiftleft(n_unshared, 52) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 12
    )
    weight = 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
    postings = sketches.select(
        "doc_id", weight.alias("weight"), hub_key.alias("name"), "terms"
    )
    postings = postings.withColumn("term", F.explode("terms")).drop("terms")
    posting_lists = (
        postings.groupBy("term")
        .agg(F.count("*").alias("length"), F.min("name").alias("hub"))
        .filter(F.col("length") > 1)
    )
    terms_by_freq = F.sort_array(
        F.collect_list(F.struct("length", "term", "hub")), asc=False
    )
    prefix = F.slice(terms_by_freq, minhash.min_collisions, minhash.coordinates)
    return (
        postings.join(materialize(posting_lists, "posting-lists"), "term")
        .repartition("doc_id")
        .groupBy("doc_id", "weight")
        .agg(F.array_distinct(prefix["hub"]).alias("hubs"))
        .withColumn("best_hub", F.array_min("hubs"))
        .select(F.explode("hubs").alias("hub"), "doc_id", "weight", "best_hub")
    )


def _merge_hubs(members: DataFrame) -> DataFrame:
    """Merge each hub into the most central hub of its members, and drop single-document hubs.

    A duplicate cluster has several hubs with largely the same members, which usually merge to one.
    """
    hub_mapping = members.groupBy("hub").agg(
        F.min("best_hub").alias("name"), F.count("*").alias("n")
    )
    remapped = join_null_safe(
        members, hub_mapping.filter(F.col("n") > 1), ["hub"], "inner"
    )
    return remapped.select(F.col("name").alias("hub"), "doc_id", "weight").distinct()


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per hub that fits in a block. Larger hubs are partitioned into small tiles in
    two different ways, so that links within tiles already connect a cluster of any size.
    """
    is_oversized = F.col("blocks") > 1
    salt = F.explode(F.sequence(F.lit(0), is_oversized.cast("int")))
    n_tiles = F.when(is_oversized, F.col("blocks") * _FIRST_TILES_PER_BLOCK).otherwise(
        1
    )
    block = assign_random_block(n_tiles, F.col("cut"))
    return members.withColumn("cut", salt).withColumns(
        {
            "label": F.col("doc_id"),
            "block": block,
            "tile": F.struct("hub", "cut", block),
        }
    )


def _find_tile_components(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (node, parent) rows mapping each label to the smallest label in its component."""
    groups = tiles.select("tile", "block", "label", "terms", "text").groupBy("tile")
    edges = map_groups(groups, partial(link_tile, minhash), "node long, parent long")
    return find_connected_components(edges)


def _relabel(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = df.join(parents, F.col("label") == F.col("node"), "left")
    return joined.withColumn("label", F.coalesce("parent", "label")).drop(
        "node", "parent"
    )


def _get_distinct_contents(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "terms", "text").dropDuplicates(["doc_id"])


def _assign_component_labels(
    candidates: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return (doc_id, label) with the component label of each row of ``candidates``."""
    distinct_sets = candidates.groupBy("set_digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("terms").alias("terms")
    )
    distinct_sets = materialize(distinct_sets, "originals")
    members = _merge_hubs(
        materialize(_build_hub_members(distinct_sets, minhash), "members")
    )
    hubs = members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_size).alias("blocks")
    )
    members = join_null_safe(members, hubs, ["hub"], "inner")
    members = members.join(_get_distinct_contents(candidates), "doc_id")
    members = materialize(members, "members", compression="zstd")
    parents = _find_tile_components(_build_initial_tiles(members), minhash)

    representatives = distinct_sets.select("set_digest", F.col("doc_id").alias("label"))
    labels = candidates.join(representatives, "set_digest").select("doc_id", "label")
    labels = _relabel(labels, parents)
    oversized = members.filter(F.col("blocks") > 1).withColumn("label", F.col("doc_id"))
    if oversized.isEmpty():
        return labels
    tiles = build_remaining_tiles(_relabel(oversized, parents), minhash, block_size)
    return _relabel(
        labels,
        _find_tile_components(
            tiles.join(_get_distinct_contents(oversized), "doc_id"), minhash
        ),
    )


def _find_sketches_and_duplicates(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and (doc_id, label) for documents connected to a smaller id."""
    texts = docs.select(id_column(), text_column())
    n_terms = texts.count() * minhash.coordinates
    exchange = exchange_fingerprints(texts, partial(_iter_lsh_terms, minhash), n_terms)
    sketches = map_batches(
        texts, partial(_compute_sketches, minhash, exchange), _SKETCHES_SCHEMA
    )
    sketches = materialize(sketches, "sketches", compression="zstd")
    candidates = sketches.dropna(subset=["doc_id", "set_digest"])
    labels = _assign_component_labels(candidates, minhash, block_size).filter(
        "label < doc_id"
    )
    return sketches, labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's smallest id) and kept for every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size yields one shingle. Texts without words are never linked. Neither are rows with a null id,
    which are kept with a null component. Duplicate rows get the same result. ``block_size`` bounds
    per-task memory and does not affect the result.
    """
    sketches, duplicates = _find_sketches_and_duplicates(docs, minhash, block_size)
    return sketches.join(duplicates, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("label", "doc_id").alias("component_id"),
        F.col("label").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps: those with their component's smallest id."""
    _, duplicates = _find_sketches_and_duplicates(docs, minhash, block_size)
    return exclude_documents(docs, materialize(duplicates, "copies"))

"""Exact deduplication that shuffles only candidate duplicates.

A Golomb-coded fingerprint exchange (see ``fingerprints``) rules out nearly all unique texts without
shuffling them. The remaining candidates are grouped by their full bytes, so hash collisions cannot
affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.batches import Columns, map_batches
from airloom.llm.documents import id_column
from airloom.llm.fingerprints import (
    FALSE_POSITIVE_RATE,
    Exchange,
    exchange_fingerprints,
)
from airloom.operators.joins import join_null_safe
from airloom.storage import materialize


def _text_bytes(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def _iter_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch["hash"].to_numpy() for batch in batches)


def _flag_candidate_batches(
    exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    is_candidate = exchange.suspect_test()
    for batch in batches:
        yield *batch.drop_columns("hash").columns, is_candidate(
            batch["hash"].to_numpy()
        )


def _flag_duplicate_candidates(
    docs: DataFrame, columns: list[Column], false_positive_rate: float
) -> DataFrame:
    """Select ``columns`` and add an ``is_suspect`` flag for rows whose text may be duplicated."""
    text_hash = F.xxhash64(_text_bytes(F.col("text"))).alias("hash")
    exchange = exchange_fingerprints(
        docs.select(text_hash), _iter_hashes, docs.count(), false_positive_rate
    )
    schema = docs.select(*columns, F.lit(True).alias("is_suspect")).schema
    return map_batches(
        docs.select(*columns, text_hash),
        partial(_flag_candidate_batches, exchange),
        schema,
    )


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every input row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    largest doc_id, with null ids ordered first. Identical rows are each counted and reported.
    ``false_positive_rate`` is the fraction of unique texts that are shuffled unnecessarily.
    """
    flagged = _flag_duplicate_candidates(
        docs,
        [id_column(), _text_bytes(F.col("text")).alias("content")],
        false_positive_rate,
    )
    digests = flagged.select(
        "doc_id",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("is_suspect"), F.col("content")).alias("content"),
    )
    digests = materialize(digests, "digests")
    candidates = digests.filter(F.col("content").isNotNull())
    groups = candidates.groupBy("content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # This form of join lets Spark split partitions skewed by a heavily duplicated text.
    verified = join_null_safe(candidates, groups, ["content"], "inner")
    unique = digests.filter(F.col("content").isNull()).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return verified.unionByName(unique).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return exactly one row per distinct text, the one ``find_exact_duplicates`` marks as kept."""
    flagged = _flag_duplicate_candidates(
        docs, [F.struct("*").alias("document")], false_positive_rate
    )
    # Materialize so that each row goes to exactly one branch even if tasks are retried.
    flagged = materialize(flagged, "screened", compression="zstd")
    deduplicated = (
        flagged.filter("is_suspect")
        .groupBy(_text_bytes(F.col("document.text")))
        .agg(F.max_by("document", F.struct("document.doc_id")).alias("document"))
    )
    unique = flagged.filter(~F.col("is_suspect"))
    return unique.select("document.*").union(deduplicated.select("document.*"))

"""MinHash signatures and an inverted-index join that links near duplicates within a tile."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airloom.llm.arrays import (
    mark_run_starts,
    mix,
    counts_to_offsets,
    repeat_indices,
    find_in_sorted,
    concat_ranges,
    sums,
)
from airloom.llm.batches import to_numpy_columns
from airloom.llm.words import hash_ngrams, tokenize_by_whitespace

_LISTS_PER_SKIP = 24


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters that set the near-duplicate threshold and false-negative rate.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``similarity``. A pair exactly at the threshold is missed with a
    probability below ``miss_rate``, and more similar pairs far less often.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.min_collisions < 1:
            raise ValueError(
                "The similarity is above 1, or too low for so few coordinates"
            )

    @cached_property
    def exact_similarity(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    @cached_property
    def min_collisions(self) -> int:
        """The number of signature coordinates a pair must match on to be compared exactly."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        words = tokenize_by_whitespace(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts - padding, words.counts > 0)
        starts = counts_to_offsets(words.counts + padding)[:-1]
        shingles = hash_ngrams(padded, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = mark_run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], counts_to_offsets(sums(is_first, offsets))

    def terms(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signature of each non-empty set, as one hash per (coordinate, value) pair."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        multipliers = mix(np.arange(self.coordinates)) | np.uint64(1)
        min_hashes = np.empty((self.coordinates, len(starts)), np.uint64)
        permuted = np.empty_like(shingles)
        for multiplier, values in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=values
            )
        return mix(min_hashes.T + multipliers).view(np.int64)


class InvertedIndex:
    """Per-term posting lists of documents, concatenated into one sorted integer array."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray):
        self._offsets = counts_to_offsets(counts)
        self._size = len(counts)
        self._lists = np.unique(terms, return_inverse=True)[1] * self._size
        self._postings = np.sort(self._lists + repeat_indices(counts))

    def matches(
        self, doc: int, is_eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return eligible documents that share at least ``min_collisions`` terms with ``doc``.

        Results are sorted by descending overlap. ``is_eligible`` covers only the leading
        documents. A match must appear in one of the shortest posting lists (prefix filtering), so
        only those are merged. Longer lists are probed for the candidates alone, and a candidate is
        pruned as soon as it can no longer reach the threshold.
        """
        list_keys = self._lists[self._offsets[doc] : self._offsets[doc + 1]]
        starts = np.searchsorted(self._postings, list_keys)
        lengths = np.searchsorted(self._postings, list_keys + len(is_eligible)) - starts
        prefix, suffix = np.split(
            np.argsort(lengths), [max(len(list_keys) - min_collisions + 1, 0)]
        )
        merged = (
            self._postings[concat_ranges(starts[prefix], lengths[prefix])] % self._size
        )
        collisions = np.bincount(merged, minlength=len(is_eligible)) * is_eligible
        candidates = np.flatnonzero(collisions)
        while len(suffix) and len(candidates):
            probe_keys = list_keys[suffix[:_LISTS_PER_SKIP], None]
            suffix = suffix[_LISTS_PER_SKIP:]
            is_hit = find_in_sorted(self._postings, probe_keys + candidates) >= 0
            collisions[candidates] += is_hit.sum(axis=0)
            candidates = candidates[
                collisions[candidates] + len(suffix) >= min_collisions
            ]
        return candidates[np.argsort(-collisions[candidates])]


class _ShingleSets:
    def __init__(self, minhash: MinHash, texts: pa.Array):
        shingles, self._offsets = minhash.shingle_sets(texts)
        self._numbers = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._sizes = np.diff(self._offsets)
        self._marks = np.full(len(shingles), -1, np.int32)
        self._similarity = minhash.exact_similarity

    def are_similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        self._marks[self._numbers[self._offsets[doc] : self._offsets[doc + 1]]] = doc
        sizes = self._sizes[candidates]
        candidate_shingles = self._numbers[
            concat_ranges(self._offsets[candidates], sizes)
        ]
        intersection = sums(
            self._marks[candidate_shingles] == doc, counts_to_offsets(sizes)
        )
        union = self._sizes[doc] + sizes - intersection
        return (
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator
        )


def link_tile(minhash: MinHash, tile: pa.RecordBatch) -> pa.Table:
    """Run a similarity join within one block of documents, or between two blocks.

    Each row's ``label`` is the smallest document id it is known to be connected to. Returns an edge
    (node, parent) for each label that is merged into a smaller one. Documents that are already
    connected are skipped, so a near-duplicate cluster costs one exact comparison per member.
    """
    tile = tile.sort_by("block")
    blocks, initial_labels = to_numpy_columns(tile, "block", "label")
    counts = pc.list_value_length(tile["terms"]).to_numpy()
    index = InvertedIndex(tile["terms"].flatten().to_numpy(), counts)
    shingle_sets = _ShingleSets(minhash, tile["text"])
    labels = initial_labels.copy()
    second_block_start = int(np.searchsorted(blocks, blocks[-1]))
    for doc in range(second_block_start or 1, len(tile)):
        is_unconnected = labels[: second_block_start or doc] != labels[doc]
        candidates = index.matches(doc, is_unconnected, minhash.min_collisions)
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            if len(matches := batch[shingle_sets.are_similar(doc, batch)]):
                merged_labels = np.append(labels[matches], labels[doc])
                labels[np.isin(labels, merged_labels, kind="sort")] = (
                    merged_labels.min()
                )
                candidates = candidates[labels[candidates] != labels[doc]]
            batch_size *= 16
    nodes, first_rows = np.unique(initial_labels, return_index=True)
    return pa.table({"node": nodes, "parent": labels[first_rows]}).filter(
        nodes != labels[first_rows]
    )

"""Detect benchmark items in training documents using BM25 retrieval and n-gram verification.

Items are indexed as *entries* of up to ENTRY_WORDS words. Terms are word trigrams, and entries
overlap so that each trigram belongs to one. Documents are split into overlapping passages so that
any entry-length span is fully contained in one. Each passage is used as a query, and block-max WAND
retrieves all entries that reach their score threshold. Hits are then verified by measuring how much
of the item's question and answer appears around the passage. The thresholds are derived from the
verification rule, so retrieval never misses a match that the rule would accept.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.llm.arrays import (
    mark_run_starts,
    counts_to_offsets,
    repeat_indices,
    find_in_sorted,
    concat_ranges,
)
from airloom.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    to_numpy_columns,
    iter_chunks,
    use_small_batches,
)
from airloom.llm.documents import (
    id_column,
    text_column,
    fill_missing_ids,
    exclude_documents,
)
from airloom.llm.wand import BlockMaxIndex
from airloom.llm.words import hash_ngrams, tokenize_by_script
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize

ENTRY_WORDS = 32
PASSAGE_WORDS = 96
WORDS_PER_INDEX = 1_000_000

_STRIDE = PASSAGE_WORDS - ENTRY_WORDS
_NGRAM_SIZE = 3
_ENTRY_GRAMS = ENTRY_WORDS - _NGRAM_SIZE + 1
_PASSAGE_GRAMS = PASSAGE_WORDS - _NGRAM_SIZE + 1
_ROUNDING_TOLERANCE = 1e-9
# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_LEAKS_SCHEMA = "doc_id long, item_id long, question_overlap double, answer_overlap double, score double"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage leaks a benchmark item.

    A word in the item is *matched* if it belongs to a trigram that also occurs in the passage or
    within one item length of it. A leak requires either ``min_run`` consecutive matched words, or
    at least ``min_overlap`` of the question or answer together with ``min_words`` matched words
    overall (every word, for shorter items). Items with fewer than ``min_item_words`` words are
    ignored because their matches are indistinguishable from chance.
    """

    min_run: int = 13
    min_overlap: float = 0.6
    min_words: int = 10
    min_item_words: int = 4

    def fewest_grams(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of matching n-grams in a leak, for each item word count."""
        return -(
            -np.minimum(word_counts, max(min(self.min_words, self.min_run), 1))
            // _NGRAM_SIZE
        )

    def overlaps(
        self, matched: np.ndarray, question_len: int
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios, or None if the match is not a leak.

        The first ``question_len`` words are the question, and the rest are the answer.
        """
        if np.count_nonzero(matched) < min(self.min_words, self.min_run, len(matched)):
            return None
        ratios = matched[:question_len].mean(), matched[question_len:].mean()
        has_run = b"\1" * self.min_run in matched.tobytes()
        return ratios if has_run or max(ratios) >= self.min_overlap else None


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) rows into (item_id, question, answer).

    The answer is the text after the last question mark or "Answer:", or empty if neither occurs.
    """
    question = F.regexp_extract("text", r"(?is)^(.*(?:\?|\banswer\s*:)|.*)", 1)
    return benchmark.select("item_id", text_column()).select(
        "item_id",
        question.alias("question"),
        F.substr("text", F.length(question) + 1).alias("answer"),
    )


def _tokenise_item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        words = tokenize_by_script(chunk["text"])
        question_len = tokenize_by_script(chunk["question"]).counts
        question_len = np.where(
            (question_len > 0) & (question_len < words.counts),
            question_len,
            words.counts // 2,
        )
        counts = np.maximum(words.counts - _NGRAM_SIZE + 1, 0)
        ngrams = hash_ngrams(words.hashes, _NGRAM_SIZE)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        yield chunk["item_id"], question_len, to_list_array(
            counts, ngrams.view(np.int64)
        )


def _tokenise_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    texts = items.select(
        id_column("item_id"), text_column("question"), text_column("answer")
    )
    texts = texts.withColumn("text", F.concat_ws(" ", "question", "answer"))
    ngrams_df = map_batches(
        texts, _tokenise_item_batches, "item_id long, asked long, grams array<long>"
    )
    valid_df = ngrams_df.filter(
        F.size("grams") > max(rule.min_item_words - _NGRAM_SIZE, 0)
    ).distinct()
    return materialize(
        valid_df.withColumn("item", F.xxhash64("item_id", "asked", "grams")), "items"
    )


def _postings(items: DataFrame, n_entries: int, mean_length: float) -> DataFrame:
    """Return (item, part, term, uses, score) postings, with BM25 scores summing to 1 per entry."""
    size = F.size("grams").cast("long")
    entry_idx = F.floor(
        F.col("place") * F.ceil(F.col("size") / _ENTRY_GRAMS) / F.col("size")
    )
    entry_window = Window.partitionBy("item", "part")
    term_freqs = (
        items.select(
            "item", size.alias("size"), F.posexplode("grams").alias("place", "term")
        )
        .groupBy("item", entry_idx.alias("part"), "term")
        .agg(F.count("*").alias("uses"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("entries"))
    idf = F.log1p((n_entries - F.col("entries") + 0.5) / (F.col("entries") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.sum("uses").over(entry_window) / mean_length)
    scored_df = term_freqs.join(doc_freqs, "term").withColumn(
        "bm25", idf * F.col("uses") * (_K1 + 1) / (F.col("uses") + length_norm)
    )
    score = (F.col("bm25") / F.sum("bm25").over(entry_window)).alias("score")
    return materialize(
        scored_df.select("item", "part", "term", "uses", score), "postings"
    )


class _ItemIndex:
    """Inverted index and n-gram sequences for one shard of the benchmark items.

    A leak scores at least the sum of its item's k lowest n-gram scores, where k is the minimum
    number of matches the rule accepts. That score may be spread across the item's entries and
    nearby passages, but at least one (entry, passage) pair must reach the average. This average is
    the retrieval threshold for the item's entries.
    """

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        items = items.sort_by("item")
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        counts = pc.list_value_length(items["grams"]).to_numpy()
        self.sizes = counts + _NGRAM_SIZE - 1
        self._starts = counts_to_offsets(counts)
        self._grams = pc.list_flatten(items["grams"]).to_numpy().view(np.uint64)
        self._reach = (self.sizes + _PASSAGE_GRAMS - 1) // _STRIDE

        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "part", "term")]
        )
        keys, parts, terms, term_freqs, scores = to_numpy_columns(
            postings, *postings.column_names
        )
        posting_items = np.searchsorted(items["item"].to_numpy(), keys)
        is_entry_start = mark_run_starts(keys) | mark_run_starts(parts)
        self._item_of_entry = posting_items[is_entry_start]

        ngram_scores = np.repeat(scores / term_freqs, term_freqs)
        ngram_items = repeat_indices(counts)
        is_required = (
            concat_ranges(0, counts) < rule.fewest_grams(self.sizes)[ngram_items]
        )
        lowest_scores = (
            ngram_scores[np.lexsort((ngram_scores, ngram_items))] * is_required
        )
        lower_bounds = np.bincount(ngram_items, lowest_scores) * (
            1 - _ROUNDING_TOLERANCE
        )
        self._thresholds = lower_bounds / (
            np.bincount(self._item_of_entry) * (2 * self._reach + 1)
        )
        scaled = scores / self._thresholds[posting_items]
        self.index = BlockMaxIndex(np.cumsum(is_entry_start) - 1, terms, scaled)
        # An n-gram that is too common to reach the threshold alone may be missing from the hits.
        self._least_retrieved = lower_bounds - np.bincount(
            posting_items, scores * (scaled < 1)
        )

    def suspects(
        self, cursors: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage, item and best score of each candidate leak, as parallel arrays.

        A (passage, item) pair is a candidate if its nearby hits score enough in total to be a leak.
        ``cursors`` holds each passage's terms, and ``doc_idx`` the index of its source document.
        """
        passages, entries, scaled = self.index.search(cursors, 1.0)
        items = self._item_of_entry[entries]
        scores = scaled * self._thresholds[items]
        radius = self._reach[items]
        begin = np.maximum(
            passages - radius, np.searchsorted(doc_idx, doc_idx[passages])
        )
        end = np.minimum(
            passages + radius + 1, np.searchsorted(doc_idx, doc_idx[passages], "right")
        )
        hits = repeat_indices(end - begin)
        neighbours = concat_ranges(begin, end - begin)
        pairs, pair_idx = np.unique(
            neighbours * len(self.sizes) + items[hits], return_inverse=True
        )
        max_scores = np.zeros(len(pairs))
        np.maximum.at(max_scores, pair_idx, scores[hits])
        passages, items = np.divmod(pairs, len(self.sizes))
        is_candidate = (
            np.bincount(pair_idx, scores[hits]) >= self._least_retrieved[items]
        )
        return passages[is_candidate], items[is_candidate], max_scores[is_candidate]

    def matched_words(self, item: int, context_ngrams: np.ndarray) -> np.ndarray:
        ngrams = self._grams[self._starts[item] : self._starts[item + 1]]
        is_matched = find_in_sorted(np.sort(context_ngrams), ngrams) >= 0
        return np.convolve(is_matched, np.ones(_NGRAM_SIZE, bool))


_ShardLoader = Callable[[], _ItemIndex]


def _build_shard_loaders(
    items: DataFrame, rule: LeakRule, words_per_index: int
) -> list[_ShardLoader]:
    """Return a lazy loader per index shard, so that only one needs to be in memory at a time."""
    items, size = _tokenise_items(items, rule), F.size("grams")
    total_ngrams, n_entries = items.agg(
        F.sum(size), F.sum(F.ceil(size / _ENTRY_GRAMS))
    ).first()
    if not total_ngrams:
        return []
    postings = _postings(items, n_entries, total_ngrams / n_entries)
    shard = F.pmod("item", F.lit(math.ceil(total_ngrams / words_per_index)))

    def load_shard(shard_id: int) -> _ItemIndex:
        tables = (df.filter(shard == shard_id).toArrow() for df in (items, postings))
        return _ItemIndex(*tables, rule)

    return [
        partial(load_shard, shard_id)
        for (shard_id,) in items.select(shard).distinct().collect()
    ]


def _find_leaks_in_texts(
    texts: pa.Array, items: _ItemIndex, rule: LeakRule
) -> Iterator[tuple]:
    """Yield (row index, item_id, question overlap, answer overlap, score) for each verified hit."""
    words = tokenize_by_script(texts)
    passage_counts = np.maximum(
        -((ENTRY_WORDS - words.counts) // _STRIDE), words.counts >= _NGRAM_SIZE
    )
    doc_idx = repeat_indices(passage_counts)
    text_starts = words.offsets[doc_idx]
    text_ends = words.offsets[doc_idx + 1]
    passage_starts = text_starts + _STRIDE * concat_ranges(0, passage_counts)
    last_ngram_starts = text_ends[:, None] - _NGRAM_SIZE
    positions = np.minimum(
        passage_starts[:, None] + np.arange(_PASSAGE_GRAMS), last_ngram_starts
    )
    ngrams = hash_ngrams(words.hashes, _NGRAM_SIZE)
    cursors = items.index.cursors(ngrams.view(np.int64))[positions]
    for passage, item, score in zip(*items.suspects(cursors, doc_idx)):
        item_len = items.sizes[item]
        question_len = items.asked[item]
        begin = max(passage_starts[passage] - item_len, text_starts[passage])
        end = min(
            passage_starts[passage] + PASSAGE_WORDS + item_len, text_ends[passage]
        )
        matched = items.matched_words(item, ngrams[begin : end - _NGRAM_SIZE + 1])
        if overlaps := rule.overlaps(matched, question_len):
            yield doc_idx[passage], items.item_ids[item], *overlaps, score


def _search_batches(
    items: _ItemIndex, rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        if leaks := list(_find_leaks_in_texts(chunk["text"], items, rule)):
            doc_idx, *leak_columns = zip(*leaks)
            yield chunk["doc_id"].take(np.array(doc_idx)), *leak_columns


def _search_shards(
    docs: DataFrame, loaders: Sequence[_ShardLoader], rule: LeakRule
) -> DataFrame:
    texts = docs.select(id_column(), text_column())
    shard_hits = (
        map_batches(texts, partial(_search_batches, load(), rule), _LEAKS_SCHEMA)
        for load in loaders
    )
    return reduce(DataFrame.union, (materialize(hits, "leaks") for hits in shard_hits))


def _is_clean(items: _ItemIndex, rule: LeakRule) -> Column:
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(pa.record_batch({"text": texts}) for texts in batches):
            mask = np.ones(len(chunk), bool)
            mask[
                [idx for idx, *_ in _find_leaks_in_texts(chunk["text"], items, rule)]
            ] = False
            yield pa.array(mask)

    return F.arrow_udf(is_clean, "boolean")(text_column())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Return one row per leaked (doc_id, item_id) pair, with both overlaps and the BM25 score.

    ``items`` has columns item_id, question and answer. If the question or answer has no words, the
    second half of the item is used as its answer. Matching ignores case, punctuation and
    whitespace. Texts without words never match, and duplicate rows in either input count once.

    The documents are never shuffled. The index is broadcast one shard at a time, with about
    ``words_per_index`` words and one document scan per shard. The shard count does not affect the
    result.
    """
    if not (loaders := _build_shard_loaders(items, rule, words_per_index)):
        return create_small_dataframe(docs.sparkSession, [], _LEAKS_SCHEMA)
    hits = _search_shards(docs, loaders, rule)
    return hits.groupBy("doc_id", "item_id").agg(
        *(F.max(c).alias(c) for c in hits.columns[2:])
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **options
) -> DataFrame:
    """Return each input row's doc_id, contaminated flag, matched item_ids and maximum overlaps."""
    overlap_columns = ("question_overlap", "answer_overlap")
    keyed_docs = fill_missing_ids(
        docs.select(id_column().alias("given_id"), "doc_id", "text")
    )
    leaks = (
        find_leaks(keyed_docs, items, **options)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in overlap_columns),
        )
    )
    return keyed_docs.join(leaks, "doc_id", "left").select(
        F.col("given_id").alias("doc_id"),
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in overlap_columns),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag with the same options.

    The last index shard is applied as a filter during the scan. With only one shard, this takes a
    single scan and no join, regardless of how many documents are dropped.
    """
    if not (loaders := _build_shard_loaders(items, rule, words_per_index)):
        return docs
    *other_loaders, last_loader = loaders
    if other_loaders:
        contaminated_ids = (
            _search_shards(fill_missing_ids(docs), other_loaders, rule)
            .select("doc_id")
            .distinct()
        )
        docs = exclude_documents(docs, materialize(contaminated_ids, "leaking"))
    use_small_batches(docs.sparkSession)
    return docs.filter(_is_clean(last_loader(), rule))

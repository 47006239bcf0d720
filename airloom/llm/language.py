"""Language identification for texts that may mix languages.

A word's script determines its candidate languages, naive Bayes over its character n-grams scores
the candidates, and Viterbi decoding labels the spans with a penalty for each language switch. The
languages, their scripts and their n-grams are all learned from labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
    sums,
)
from airloom.llm.batches import (
    CHUNK_BYTES,
    Columns,
    to_list_array,
    map_batches,
    to_numpy_columns,
    iter_chunks,
    to_struct_array,
)
from airloom.llm.documents import id_column, text_column
from airloom.llm.viterbi import decode_spans
from airloom.llm.words import DIGIT, SCRIPTS, Words, tokenize_by_script
from airloom.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_WHOLE_WORD_LETTERS = 5
_MIN_SCRIPT_SHARE = 0.02
# In nats. Capped so that no single word, such as a name or loanword, outweighs the switch penalty.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4
# Each letter is in several overlapping features, which naive Bayes would count as independent.
_OVERLAP = 3.0

_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " spans array<struct<lang: string, start: long, end: long>>"
)


def _extract_words(texts: pa.Array) -> Words:
    words = tokenize_by_script(texts)
    return words.take(words.scripts != DIGIT)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each feature and the number of features per word.

    A word has one character trigram centred on each letter, followed by a whole-word feature: its
    hash if the word is short, otherwise its length.
    """
    counts = words.lengths + 1
    offsets = counts_to_offsets(words.lengths + 1)
    padded = np.zeros(offsets[-1] + 2, np.uint64)
    symbols = words.symbols[concat_ranges(words.starts, words.lengths)]
    padded[concat_ranges(offsets[:-1] + 1, words.lengths)] = symbols
    keys = padded[:-2] << np.uint64(32) | padded[1:-1] << np.uint64(16) | padded[2:]
    is_short = words.lengths <= _WHOLE_WORD_LETTERS
    keys[offsets[1:] - 1] = np.where(
        is_short, words.hashes, words.lengths.astype(np.uint64)
    )
    return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - _BUCKET_BITS)).view(
        np.int64
    ), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes tables with one column per language, in descending order of training size."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Score each language relative to the word's best. Unknown scripts score 0 for all."""
        vocabulary, vocab_indices = words.vocabulary()
        buckets, counts = _features(vocabulary)
        feature_scores = self.log_likelihoods.take(buckets, axis=0)
        is_candidate = self.uses_script[vocabulary.scripts]
        scores = np.add.reduceat(
            feature_scores, counts_to_offsets(counts)[:-1]
        ) / np.float32(_OVERLAP)
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
        )
        scores[~is_candidate.any(axis=1)] = 0
        return scores.take(vocab_indices, axis=0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield counts per language and slot: feature buckets first, then letter counts by script."""
    for batch in batches:
        for language in batch["lang"].unique():
            totals = np.zeros(_BUCKETS + len(SCRIPTS))
            for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], language))]):
                vocabulary, vocab_indices = _extract_words(chunk["text"]).vocabulary()
                (buckets, counts), word_freqs = _features(vocabulary), np.bincount(
                    vocab_indices
                ).astype(float)
                np.add.at(totals, buckets, np.repeat(word_freqs, counts))
                np.add.at(
                    totals[_BUCKETS:],
                    vocabulary.scripts,
                    word_freqs * vocabulary.lengths,
                )
            slots = np.flatnonzero(totals)
            yield pa.repeat(language, len(slots)), slots, totals[slots]


def train_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a naive Bayes model on the full text of every document that has a ``lang``.

    The model takes half a megabyte per language, regardless of corpus size. Labels whose texts
    have no letters are skipped. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_column()
    ).dropna()
    counts = map_batches(
        labelled, _count_features, "lang string, slot long, uses double"
    )
    counts = materialize(
        counts.groupBy("lang", "slot").agg(F.sum("uses").alias("uses")), "n-grams"
    )
    sizes = (
        counts.groupBy("lang")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "lang")
    )
    languages = tuple(row.lang for row in sizes.limit(max_languages + 1).collect())
    if len(languages) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    count_matrix = np.zeros((_BUCKETS + len(SCRIPTS), len(languages)), np.float32)
    for column, language in zip(count_matrix.T, languages):
        language_counts = (
            counts.filter(F.col("lang") == language).drop("lang").toArrow()
        )
        np.put(column, *to_numpy_columns(language_counts, "slot", "uses"))
    likelihoods, script_shares = (
        part / part.sum(axis=0) for part in np.split(count_matrix, [_BUCKETS])
    )
    # Smooth all languages equally so that unseen features do not favour low-resource languages.
    likelihoods += 0.001 * likelihoods.max(axis=1, keepdims=True, initial=1e-9)
    return LanguageModel(
        languages, np.log(likelihoods), script_shares >= _MIN_SCRIPT_SHARE
    )


def _label(model: LanguageModel, texts: pa.Array, penalty: float) -> Columns:
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    words = _extract_words(texts)
    languages = np.array(model.languages, object)
    words = words.take(has_letters[words.rows])
    scores = model.word_scores(words)
    span_starts, labels = decode_spans(
        scores, words.offsets[:-1][words.counts > 0], penalty
    )
    span_offsets = np.append(span_starts, len(scores))
    span_counts = np.diff(np.searchsorted(span_starts, words.offsets))
    rows = repeat_indices(span_counts)

    span_scores = np.add.reduceat(scores, span_starts, dtype=float)
    label_scores = span_scores[np.arange(len(labels)), labels]
    confidence = np.exp(label_scores - np.logaddexp.reduce(span_scores, axis=1))
    weighted_letters = np.zeros((len(texts), len(languages)))
    np.add.at(
        weighted_letters, (rows, labels), confidence * sums(words.lengths, span_offsets)
    )
    doc_scores = weighted_letters.max(axis=1) / np.maximum(
        sums(words.lengths, words.offsets), 1
    )

    text_starts = words.text_offsets[rows]
    ends = (words.starts + words.lengths)[span_offsets[1:] - 1]
    span_langs = pa.array(languages[labels], pa.string())
    spans = to_struct_array(
        lang=span_langs,
        start=words.starts[span_starts] - text_starts,
        end=ends - text_starts,
    )
    predictions = np.where(
        has_letters, languages[weighted_letters.argmax(axis=1)], UNDETERMINED
    )
    return predictions, doc_scores.clip(0, 1), to_list_array(span_counts, spans)


def _identify_batches(
    model: LanguageModel, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(
        batches, limit=CHUNK_BYTES * 16 // max(len(model.languages), 16)
    ):
        yield chunk["doc_id"], *_label(model, chunk["text"], penalty)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return doc_id, lang_pred, score and ``spans`` (code points, end exclusive) for every row.

    Predictions use only the text. ``score`` is the fraction of its letters in spans of the
    predicted language, weighted by each span's label probability. Ties, and texts in a script that
    no language uses, resolve to the language with the most training text. A text without letters
    is labelled "und" with score 0, as is every text if the model has no languages.
    """
    if not model.languages:
        fallback = F.struct(id_column(), F.lit(UNDETERMINED), F.lit(0.0), F.array())
        return docs.select(
            fallback.cast(f"struct<{_RESULT_SCHEMA}>").alias("result")
        ).select("result.*")
    identify_fn = partial(_identify_batches, model, switch_penalty)
    return map_batches(
        docs.select(id_column(), text_column()), identify_fn, _RESULT_SCHEMA
    )

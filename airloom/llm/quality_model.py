"""Document classifier that predicts junk and toxicity probabilities from the text alone.

Each defect type has a logistic regression over text statistics and the most discriminative words
and stems. Both the weights and the lexicon are learned from labels; there is no fixed word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.arrays import mark_run_starts, find_in_sorted, sums
from airloom.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    to_numpy_columns,
    iter_chunks,
    to_utf8_buffers,
)
from airloom.llm.documents import id_column, text_column
from airloom.llm.logistic import fit_logistic, sigmoid
from airloom.llm.words import DIGIT, Words, hash_ngrams, tokenize_by_script
from airloom.storage import materialize

MAX_EXAMPLES = 10_000
DEFECT_TYPES = ("junk", "toxic")

_WORDS_PER_DEFECT = 256
# Use word prefixes as stems to cover inflected forms missing from the labelled data.
_STEM_LENGTHS = (4, 6)
# About one word in two million reaches this chi-square value by chance.
_MIN_CHI_SQUARE = 25
_KNOT_QUANTILES = (0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1)
_SYMBOLS = np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~"))
_ROW_BITS = np.uint64(24)


def _count_distinct_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    keys = np.sort(
        words.rows.astype(np.uint64) << (64 - _ROW_BITS) | hashes >> _ROW_BITS
    )
    return sums(mark_run_starts(keys), words.offsets)


def _compute_text_stats(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute per-text statistics, such as length and symbol, uppercase and repetition ratios."""
    data, offsets = to_utf8_buffers(texts)
    byte_flags = (
        _SYMBOLS.take(data),
        (data >= ord("A")) & (data <= ord("Z")),
        (data == ord(".")) | (data == ord(",")),
        data == ord(" "),
        data == ord("\n"),
    )
    previous_hashes = np.roll(words.hashes, 1)
    previous_hashes[words.offsets[:-1][words.counts > 0]] = 0
    bigrams = hash_ngrams(np.column_stack([previous_hashes, words.hashes]).ravel(), 2)[
        ::2
    ]
    word_features = (
        words.lengths,
        words.lengths <= 3,
        words.scripts == DIGIT,
        words.hashes == previous_hashes,
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.log(n_words),
            *(sums(flags, offsets) / n_bytes for flags in byte_flags),
            *(sums(values, words.offsets) / n_words for values in word_features),
            *(
                _count_distinct_words(words, hashes) / n_words
                for hashes in (words.hashes, bigrams)
            ),
        ]
    )


def _hash_word_forms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of word and stem hashes per distinct word, and each token's row index."""
    vocabulary, vocab_indices = words.vocabulary()
    stems = (vocabulary.stem_hashes(length) for length in _STEM_LENGTHS)
    return np.column_stack([vocabulary.hashes, *stems]).view(np.int64), vocab_indices


def _extract_features(
    texts: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the statistics, lexicon word indicators and word count of each text."""
    words = tokenize_by_script(texts)
    has_word = np.zeros((len(texts), len(lexicon) + 1), bool)
    forms, vocab_indices = _hash_word_forms(words)
    has_word[words.rows[:, None], find_in_sorted(lexicon, forms)[vocab_indices]] = True
    return _compute_text_stats(texts, words), has_word[:, :-1], words.counts


def _encode_piecewise_linear(stats: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as ramps between quantile knots, so both extremes can be penalised."""
    widths = np.diff(knots, axis=0)
    ramps = ((stats[:, None] - knots[:-1]) / np.where(widths > 0, widths, np.inf)).clip(
        0, 1
    )
    return ramps.reshape(len(stats), widths.size)


class _DefectClassifier:
    """Logistic regression over text statistics and a subset of the lexicon columns.

    Positive examples usually contain several discriminative words, so no single word gets much
    weight. An extra feature lets one word decide: the highest defect rate among the text's words.
    """

    def __init__(
        self,
        stats: np.ndarray,
        has_word: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
    ):
        self._knots = np.quantile(stats, _KNOT_QUANTILES, axis=0)
        self._columns = columns
        doc_freq = has_word[:, columns].sum(axis=0)
        positive_freq = labels @ has_word[:, columns]
        self._shares = positive_freq / (doc_freq + 1)
        # Train on leave-one-out defect rates to avoid target leakage.
        features = self._features(
            stats, has_word, (positive_freq - labels[:, None]) / doc_freq
        )
        *self._weights, self._intercept = fit_logistic(features, labels, lasso=0.25)

    def _features(
        self, stats: np.ndarray, has_word: np.ndarray, defect_rates: np.ndarray
    ) -> np.ndarray:
        has_word = has_word[:, self._columns]
        max_rate = (has_word * defect_rates).max(axis=1, initial=0)
        return np.column_stack(
            [_encode_piecewise_linear(stats, self._knots), has_word, max_rate]
        )

    def probabilities(self, stats: np.ndarray, has_word: np.ndarray) -> np.ndarray:
        features = self._features(stats, has_word, self._shares)
        return sigmoid(features @ self._weights + self._intercept)


@dataclass(frozen=True)
class QualityModel:
    """Per-defect classifiers. A defect with no positive examples has none and is not predicted."""

    lexicon: np.ndarray
    faults: dict[str, _DefectClassifier]

    def fault_probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one probability array per DEFECT_TYPES entry. Texts with no words are always junk."""
        stats, has_word, n_words = _extract_features(texts, self.lexicon)
        probabilities = {defect: np.zeros(len(texts)) for defect in DEFECT_TYPES}
        for defect, model in self.faults.items():
            probabilities[defect] = model.probabilities(stats, has_word)
        probabilities["junk"][n_words == 0] = 1
        return list(probabilities.values())


def _count_words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the labelled and the positive texts containing each word or stem, per defect type."""
    for chunk in iter_chunks(batches, limit=2 << 20):
        words = tokenize_by_script(chunk["text"])
        forms, vocab_indices = _hash_word_forms(words)
        hashes, inverse = np.unique(forms.ravel(), return_inverse=True)
        pair_keys = (
            inverse.reshape(forms.shape)[vocab_indices] * len(chunk)
            + words.rows[:, None]
        )
        pair_keys = np.sort(pair_keys, axis=None)
        vocab_indices, rows = np.divmod(
            pair_keys[mark_run_starts(pair_keys)], len(chunk)
        )
        labels = [label[rows] for label in to_numpy_columns(chunk, *DEFECT_TYPES)]
        counts = (
            np.bincount(vocab_indices, label >= min_label)
            for label in labels
            for min_label in (0, 1)
        )
        yield hashes, *counts


def _select_discriminative_words(examples: DataFrame) -> dict[str, np.ndarray]:
    count_columns = [
        f"{defect}_{suffix}" for defect in DEFECT_TYPES for suffix in ("seen", "faulty")
    ]
    schema = ", ".join(["word long", *(f"{name} double" for name in count_columns)])
    counts = map_batches(examples, _count_words_by_label, schema).groupBy("word")
    counts = counts.agg(*(F.sum(name).alias(name) for name in count_columns))
    counts = materialize(
        counts.filter(F.greatest(*count_columns[1::2]) >= 3), "word-counts"
    )
    labels = examples.select(*DEFECT_TYPES).toArrow()
    words_by_defect = {}
    for defect, label in zip(DEFECT_TYPES, to_numpy_columns(labels, *DEFECT_TYPES)):
        total = float((label >= 0).sum())
        n_positive = float((label > 0).sum())
        doc_freq = F.col(f"{defect}_seen")
        excess = F.col(f"{defect}_faulty") * total - doc_freq * n_positive
        marginals = doc_freq * (total - doc_freq) * n_positive * (total - n_positive)
        chi_square = F.try_divide(total * excess**2, marginals)
        significant_words = counts.filter(
            (excess > 0) & (chi_square >= _MIN_CHI_SQUARE)
        )
        top_words = significant_words.orderBy(chi_square.desc(), "word").limit(
            _WORDS_PER_DEFECT
        )
        words_by_defect[defect] = np.array(
            [row.word for row in top_words.collect()], np.int64
        )
    return words_by_defect


def _featurize_examples(
    lexicon: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        stats, has_word, _ = _extract_features(chunk["text"], lexicon)
        features = (
            to_list_array([matrix.shape[1]] * len(chunk), matrix.ravel())
            for matrix in (stats, has_word)
        )
        yield chunk["doc_id"], *(chunk[defect] for defect in DEFECT_TYPES), *features


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` texts, labelled 1, 0 or -1 (unknown) for each defect type."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    flags = {"junk": F.col("quality").cast("int") == 0, "toxic": toxic.cast("int") > 0}
    max_flags = (
        F.max(flag.cast("int")).alias(defect) for defect, flag in flags.items()
    )
    texts = docs.select(id_column(), text_column())
    sampled_labels = (
        labels.groupBy(id_column())
        .agg(*max_flags)
        .dropna(how="all", subset=list(DEFECT_TYPES))
        .join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(size)
        .fillna(-1)
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    return materialize(sample, "examples")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on up to ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has doc_id, quality (0 is junk) and optionally toxic. Null labels and labels with no
    matching document are ignored. When labels conflict, the junk or toxic label takes precedence.
    """
    examples = _sample_labelled_docs(docs, labels, max_examples)
    words_by_defect = _select_discriminative_words(examples)
    lexicon = np.unique(np.concatenate(list(words_by_defect.values())))
    schema = (
        "doc_id long, junk int, toxic int, shape array<double>, has_word array<boolean>"
    )
    featurized = map_batches(examples, partial(_featurize_examples, lexicon), schema)
    table = featurized.toArrow().sort_by("doc_id")
    classifiers = {}
    for defect, words in words_by_defect.items():
        label, *features = to_numpy_columns(
            table.filter(pc.field(defect) >= 0), defect, "shape", "has_word"
        )
        if label.any():
            columns = np.searchsorted(lexicon, words)
            classifiers[defect] = _DefectClassifier(
                *map(np.stack, features), columns, label
            )
    return QualityModel(lexicon, classifiers)

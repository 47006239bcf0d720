"""PII detection with weak supervision, requiring no hand-labelled text.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's accuracy from their agreement across the corpus (Dawid and Skene, 1979), and the
resulting soft labels train the final span classifier. Spans with identical votes and features are
aggregated first, so both models are fitted on a small table.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.batches import Columns, map_batches, to_numpy_columns, iter_chunks
from airloom.llm.documents import id_column, text_column
from airloom.llm.logistic import fit_logistic, sigmoid
from airloom.llm.pii_candidates import EXTENDED_KINDS, BASE_KINDS, find_candidate_spans
from airloom.llm.pii_labelers import LABELERS, Labeler
from airloom.storage import materialize

PII_KINDS = BASE_KINDS + EXTENDED_KINDS
MAX_PATTERNS = 100_000

_CONTEXT_CHARACTERS = 40
# Prior firing rates of a labeler on (non-PII, PII) spans.
# Negative labelers match known exceptions, so they start with a higher precision.
_PRIOR_FOR = (0.02, 0.5)
_PRIOR_AGAINST = (0.5, 0.005)
# An abstaining labeler reduces the odds by at most a factor of four.
_MIN_ABSTAIN_RATE = 0.25
# Classifier features used in addition to the votes, as (field, pattern).
_FEATURE_PATTERNS = (
    ("text", r"\d"),
    ("text", r"\p{Lu}"),
    ("text", r"\p{Ll}"),
    ("text", " "),
    ("text", "^.{12}"),
    ("text", "^.{24}"),
    ("before", r"(?:^|[.!?\n])\s*\z"),
    ("before", r"""[:=]\s*["']?\z"""),
    ("after", r"^(?:[.,;\n]|\z)"),
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier coefficients, keyed by PII kind."""

    reliabilities: dict[str, dict[str, float]]
    coefficients: dict[str, np.ndarray]


def _extract_spans_with_context(text: str) -> list[tuple]:
    def left_context(start: int) -> str:
        return text[max(start - _CONTEXT_CHARACTERS, 0) : start]

    return [
        (
            kind,
            start,
            end,
            text[start:end],
            left_context(start),
            text[end : end + _CONTEXT_CHARACTERS],
        )
        for kind, start, end in find_candidate_spans(text)
    ]


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        yield chunk["doc_id"], [
            _extract_spans_with_context(text) for text in chunk["text"].to_pylist()
        ]


def _bits(flags: Iterable[Column]) -> Column:
    return sum(F.shiftleft(flag.cast("long"), i) for i, flag in enumerate(flags))


def vote(docs: DataFrame, labelers: Sequence[Labeler] = LABELERS) -> DataFrame:
    """Return doc_id and ``candidates`` per row, with each span's votes and features as a bitmask."""
    if len(labelers) + len(_FEATURE_PATTERNS) > 63:
        raise ValueError(f"At most {63 - len(_FEATURE_PATTERNS)} labelers can vote")

    def encode_span(span: Column) -> Column:
        vote_bits = _bits(labeler.fires(span) for labeler in labelers)
        feature_bits = _bits(
            span[field].rlike(pattern) for field, pattern in _FEATURE_PATTERNS
        )
        span_fields = (span[field].alias(field) for field in ("kind", "start", "end"))
        return F.struct(
            *span_fields,
            (F.shiftleft(vote_bits, len(_FEATURE_PATTERNS)) + feature_bits).alias(
                "features"
            ),
        )

    fields = (
        "kind string, start long, end long, text string, before string, after string"
    )
    schema = f"doc_id long, candidates array<struct<{fields}>>"
    candidates = map_batches(
        docs.select(id_column(), text_column()), _find_candidates, schema
    )
    return candidates.withColumn("candidates", F.transform("candidates", encode_span))


def estimate_labeler_accuracy(
    fired: np.ndarray, counts: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each vote pattern's PII probability and each labeler's accuracy when it votes,
    given the boolean matrix ``fired[pattern, labeler]``.

    Labelers have narrow coverage. An unconstrained model would treat two that never fire together
    as conflicting and learn one of them as a non-PII signal. To prevent this, abstentions carry
    little weight, and only spans with a negative vote count as evidence of false positives. Spans
    with no positive vote are non-PII, and the prior is weighted at about 5% of the span count.
    """
    prior = np.where(is_positive[:, None], _PRIOR_FOR, _PRIOR_AGAINST).T
    has_positive_vote = fired[:, is_positive].any(axis=1)
    has_negative_vote = fired[:, ~is_positive].any(axis=1)
    prior_strength = 10 + counts.sum() / 20
    rates = prior
    class_sizes = np.ones(2)

    def estimate_firing_rates(mass: np.ndarray) -> np.ndarray:
        return (mass @ fired + prior_strength * prior) / (
            mass.sum(axis=1, keepdims=True) + prior_strength
        )

    for _ in range(500):
        abstain_rates = np.maximum(1 - rates, _MIN_ABSTAIN_RATE)
        log_likelihoods = fired @ np.log(rates.T) + ~fired @ np.log(abstain_rates.T)
        log_negative, log_positive = (log_likelihoods + np.log(class_sizes)).T
        posterior = sigmoid(log_positive - log_negative) * has_positive_vote
        mass, previous_rates = np.array([1 - posterior, posterior]) * counts, rates
        class_sizes = mass.sum(axis=1) + prior_strength
        rates = estimate_firing_rates(mass)
        np.minimum(
            rates[0],
            estimate_firing_rates(mass * has_negative_vote)[0],
            out=rates[0],
            where=is_positive,
        )
        if np.allclose(rates, previous_rates, rtol=0, atol=1e-8):
            break
    expected_votes = rates * class_sizes[:, None]
    return posterior, np.where(
        is_positive, expected_votes[1], expected_votes[0]
    ) / expected_votes.sum(axis=0)


def _unpack_bitmasks(masks: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return (masks[:, None] >> np.array(bits, np.int64)) & 1 == 1


def train_span_model(
    candidates: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    max_patterns: int = MAX_PATTERNS,
) -> SpanModel:
    """Fit the label model and the span classifier on the output of ``vote``.

    Labeler accuracies use all spans, since a kind with n labelers has at most 2**n vote patterns.
    The classifier trains on the ``max_patterns`` most frequent combinations of votes and features.
    """
    patterns = (
        candidates.select(F.inline("candidates")).groupBy("kind", "features").count()
    )
    patterns = materialize(patterns, "patterns")
    votes = F.shiftright("features", len(_FEATURE_PATTERNS)).alias("votes")
    vote_counts = (
        patterns.groupBy("kind", votes).agg(F.sum("count").alias("count")).toArrow()
    )
    examples = (
        patterns.orderBy(F.desc("count"), "kind", "features")
        .limit(max_patterns)
        .toArrow()
    )

    model = SpanModel({}, {})
    for kind in examples["kind"].unique().to_pylist():
        kind_labelers = {
            i: labeler
            for i, labeler in enumerate(labelers)
            if kind in labeler.kinds.split()
        }
        kind_filter = pc.field("kind") == kind
        masks, counts = to_numpy_columns(
            vote_counts.filter(kind_filter).sort_by("votes"), "votes", "count"
        )
        is_positive = np.array(
            [labeler.vote for labeler in kind_labelers.values()], bool
        )
        posterior, accuracies = estimate_labeler_accuracy(
            _unpack_bitmasks(masks, list(kind_labelers)), counts, is_positive
        )
        names = (labeler.name for labeler in kind_labelers.values())
        model.reliabilities[kind] = dict(zip(names, accuracies.tolist()))

        features, weights = to_numpy_columns(
            examples.filter(kind_filter), "features", "count"
        )
        targets = posterior[np.searchsorted(masks, features >> len(_FEATURE_PATTERNS))]
        design_matrix = _unpack_bitmasks(
            features, range(len(_FEATURE_PATTERNS) + len(labelers))
        )
        model.coefficients[kind] = fit_logistic(design_matrix, targets, weights)
    return model


def classify_spans(
    candidates: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Keep all base spans and any other candidate with a probability of at least ``threshold``."""

    def score_span(span: Column) -> Column:
        weights = F.lit([-np.inf])
        for kind, coefficients in model.coefficients.items():
            weights = F.when(span["kind"] == kind, F.lit(coefficients)).otherwise(
                weights
            )
        # Treat the intercept as the weight of an extra bit that is always set.
        bits = span["features"].bitwiseOR(F.pow(2, F.size(weights) - 1).cast("long"))
        active_weights = F.filter(weights, lambda _, i: F.getbit(bits, i) == 1)
        logit = F.aggregate(
            active_weights, F.lit(0.0), lambda acc, weight: acc + weight
        )
        rank = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        scored_span = span.dropFields("features").withField(
            "probability", 1 / (1 + F.exp(-logit))
        )
        return F.struct(rank.alias("rank"), scored_span.alias("span"))

    def is_accepted(span: Column) -> Column:
        return span["kind"].isin(*BASE_KINDS) | (span["probability"] >= threshold)

    sorted_spans = F.sort_array(F.transform("candidates", score_span))["span"]
    return candidates.select(
        "doc_id", F.filter(sorted_spans, is_accepted).alias("spans")
    )


def find_personal_data(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id and ``spans`` (kind, start, end, probability) per row, in PII_KINDS order.

    Offsets are in code points and ends are exclusive. Spans of BASE_KINDS have passed strict
    validation and are always kept; the classifier filters the other kinds. Spans may overlap. Null
    and empty texts have no spans. Each input row yields one output row, with or without an id, and
    documents are never shuffled.
    """
    candidates = materialize(vote(docs, labelers), "votes")
    return classify_spans(candidates, train_span_model(candidates, labelers), threshold)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as <EMAIL>. Overlapping spans share one tag."""
    sorted_spans = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], s.alias("span")))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        tag = F.when(
            span["start"] >= acc["end"], F.format_string("<%s>", F.upper(span["kind"]))
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            F.concat_ws("", acc["text"], gap, tag).alias("text"), end.alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        sorted_spans["span"],
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )

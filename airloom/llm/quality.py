"""Document quality scoring from text and site-level signals, using hierarchical empirical Bayes.

Each host's rate of acceptable documents is distributed around the corpus rate, and each path's
around its host's. The variances are estimated from the classifier scores of all documents. Large
sites are dominated by their own data, sparse ones are shrunk towards the parent level, and the site
has no effect if there is no between-site variance. The path posterior then replaces the corpus-wide
prior in each document's odds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.batches import Columns, map_batches, iter_chunks
from airloom.llm.documents import (
    id_column,
    label_column,
    text_column,
    fill_missing_ids,
    exclude_documents,
)
from airloom.llm.quality_model import QualityModel
from airloom.storage import materialize

_PROBABILITY_EPSILON = 1e-6
_MAX_PRIOR_STRENGTH = 1e9


@dataclass(frozen=True)
class Priors:
    """The corpus mean and the host and path prior strengths, as document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def _classify_batches(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        yield *chunk.drop_columns("text").columns, *model.fault_probabilities(
            chunk["text"]
        )


def estimate_priors(path_stats: DataFrame) -> Priors:
    """Fit the priors by the method of moments (nested ANOVA).

    ``path_stats`` has one row per host and path, with the count, sum and sum of squares of scores.
    """
    n, total = F.col("n"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum(n * n).alias("crowding"),
        F.sum(total * total / n).alias("path_squares"),
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
    )
    corpus = host_stats.agg(
        F.count("*").alias("hosts"),
        F.sum(n * n).alias("host_crowding"),
        F.sum(F.col("crowding") / n).alias("inner_crowding"),
        F.sum(total * total / n).alias("host_squares"),
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
    ).first()
    if not corpus.n:
        return Priors(0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH)

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares / dof, 0.0) if dof > 0.5 else 0.0

    within_variance = estimate_variance(
        corpus.squares - corpus.path_squares, corpus.n - corpus.paths
    )
    path_variance = estimate_variance(
        corpus.path_squares
        - corpus.host_squares
        - within_variance * (corpus.paths - corpus.hosts),
        corpus.n - corpus.inner_crowding,
    )
    lower_level_squares = within_variance * (corpus.hosts - 1)
    lower_level_squares += path_variance * (
        corpus.inner_crowding - corpus.crowding / corpus.n
    )
    host_variance = estimate_variance(
        corpus.host_squares - corpus.total**2 / corpus.n - lower_level_squares,
        corpus.n - corpus.host_crowding / corpus.n,
    )
    strengths = (
        within_variance / var if var else _MAX_PRIOR_STRENGTH
        for var in (host_variance, path_variance)
    )
    return Priors(
        corpus.total / corpus.n,
        *(min(max(s, 1.0), _MAX_PRIOR_STRENGTH) for s in strengths),
    )


def _odds(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return clipped / (1 - clipped)


def with_posteriors(scores: DataFrame) -> DataFrame:
    """Add host_posterior, path_posterior and posterior to materialized (host, path, evidence) rows.

    Host and path posteriors are leave-one-out, to avoid double-counting the row's own evidence.
    """
    evidence = F.col("evidence")
    path_stats = scores.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("n"),
        F.sum(evidence).alias("total"),
        F.sum(evidence * evidence).alias("squares"),
    )
    path_stats = materialize(path_stats, "paths")
    priors = estimate_priors(path_stats)

    def weight(n_docs: Column) -> Column:
        """Return a document's weight in the host estimate, given its path's document count."""
        return priors.path_strength / (priors.path_strength + n_docs)

    n, total = F.col("n"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(weight(n) * n).alias("host_n"),
        F.sum(weight(n) * total).alias("host_total"),
    )
    site_stats = materialize(
        path_stats.join(materialize(host_stats, "hosts"), "host"), "sites"
    )
    loo_n, loo_total = n - 1, total - evidence
    host_posterior = (
        priors.host_strength * priors.mean
        + (F.col("host_total") - weight(n) * total + weight(loo_n) * loo_total)
    ) / (
        priors.host_strength + (F.col("host_n") - weight(n) * n + weight(loo_n) * loo_n)
    )
    path_posterior = (priors.path_strength * host_posterior + loo_total) / (
        priors.path_strength + loo_n
    )
    adjusted_evidence = (
        evidence * _odds(F.col("path_posterior")) / _odds(F.lit(priors.mean))
    )
    return (
        scores.join(site_stats, ["host", "path"])
        .select(
            *scores.columns,
            host_posterior.alias("host_posterior"),
            path_posterior.alias("path_posterior"),
        )
        .withColumn(
            "posterior", adjusted_evidence / (adjusted_evidence + (1 - evidence))
        )
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Compute each row's probability of being neither junk nor toxic, and flag the rows to keep.

    Output columns are doc_id, host, path, the classifier's p_junk, p_toxic and ``evidence``,
    host_posterior, path_posterior, posterior and kept. For crawled documents, pass ``url_host`` and
    ``url_section`` of the URL; by default, source is used as the host and language as the path.

    Null hosts and paths are grouped under the empty string. Texts with no words are rejected
    regardless of site. Duplicate rows and rows without an id are scored like any other.
    """
    texts = docs.select(
        id_column(),
        label_column(host, "host"),
        label_column(path, "path"),
        text_column(),
    )
    schema = "doc_id long, host string, path string, p_junk double, p_toxic double"
    scores = map_batches(texts, partial(_classify_batches, model), schema)
    scores = scores.withColumn(
        "evidence", (1 - F.col("p_junk")) * (1 - F.col("p_toxic"))
    )
    posteriors = with_posteriors(materialize(scores, "scores"))
    return posteriors.withColumn("kept", F.col("posterior") >= threshold)


def drop_low_quality(docs: DataFrame, model: QualityModel, **options) -> DataFrame:
    """Drop the rows that ``score_quality`` rejects with the given options."""
    rejected = score_quality(fill_missing_ids(docs), model, **options).filter(
        ~F.col("kept")
    )
    return exclude_documents(docs, materialize(rejected.select("doc_id"), "rejected"))

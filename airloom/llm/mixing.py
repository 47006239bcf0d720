"""Resample a corpus to target token shares by source, language and topic.

Iterative proportional fitting (raking) gives each (source, language, topic) cell a sampling rate,
the product of one factor per dimension, such that all three marginals are met. Source cardinality
is unbounded, so source factors stay distributed. Language and topic factors fit on the driver.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.llm.batches import iter_chunks, to_struct_array, use_small_batches
from airloom.llm.documents import id_column, label_column, text_column
from airloom.llm.words import tokenize_by_script
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize

VOCABULARY_TOPICS = 8
MAX_DRIVER_CELLS = 100_000

_CONTENT_WORD_LETTERS = 6
_TOLERANCE, _REPORTED_MISS = 1e-6, 1e-3
_MAX_SWEEPS = 20
_STEPS_PER_SWEEP = 5000
_MAX_FACTOR = 1e5
_LANG_TOPIC_KEYS = ["lang", "topic"]
_STRATUM_KEYS = ["source", *_LANG_TOPIC_KEYS]

Target = Mapping[str, float] | float


@dataclass(frozen=True)
class Mixture:
    """Target distribution and sampling settings for a corpus mix.

    Each target is either a mapping of values to relative weights, where omitted values get weight
    0, or an exponent applied to the corpus's shares: 1 preserves them and 0 makes them uniform. The
    token budget is ``token_share`` times the corpus's tokens. A rate above 1 repeats documents.
    Rates are capped at ``max_copies`` so that a tiny source falls short rather than being
    memorised. Its shortfall is redistributed to the others in proportion to their targets.
    """

    sources: Target = 0.7
    languages: Target = 0.7
    topics: Target = 0.7
    token_share: float = 0.5
    max_copies: float = 4.0
    seed: int = 0


def _profile_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chunk in iter_chunks(pa.record_batch({"text": texts}) for texts in batches):
        words = tokenize_by_script(chunk["text"])
        content_words = words.take(words.lengths >= _CONTENT_WORD_LETTERS)
        buckets = (content_words.hashes % VOCABULARY_TOPICS).view(np.int64)
        flat_indices = content_words.rows * VOCABULARY_TOPICS + buckets
        counts = np.bincount(flat_indices, minlength=len(chunk) * VOCABULARY_TOPICS)
        yield to_struct_array(
            tokens=words.counts, topic=counts.reshape(len(chunk), -1).argmax(axis=1)
        )


def text_profile() -> Column:
    """Derive ``tokens`` and ``topic`` from the text, for documents that lack them.

    Tokens are words. Long words are hashed into buckets, and the topic is the text's most frequent
    bucket, so texts dominated by the same words share a topic. No training is required.
    """
    return F.arrow_udf(_profile_batches, "tokens long, topic long")(text_column())


def _source_weight(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.sum("n_tokens").over(Window.partitionBy("source")) ** target
    weights = F.map_from_arrays(
        F.lit(list(target)), F.lit([float(w) for w in target.values()])
    )
    return F.coalesce(F.try_element_at(weights, F.col("source")), F.lit(0.0))


def _shares(tokens: pd.Series, target: Target) -> pd.Series:
    """Return the target share of each value present in the corpus."""
    if isinstance(target, Mapping):
        weights = pd.Series(target, dtype=float).reindex(tokens.index, fill_value=0.0)
    else:
        weights = tokens.astype(float) ** target
    return (weights / weights.sum()).fillna(0.0)


def _collect_totals(cells: DataFrame, *by: Column, **tokens: Column) -> pd.DataFrame:
    sums = (F.zeroifnull(F.sum(column)).alias(name) for name, column in tokens.items())
    totals = cells.groupBy(*by, *_LANG_TOPIC_KEYS).agg(*sums)
    keys = totals.columns[: -len(tokens)]
    table = totals.orderBy(*keys).limit(MAX_DRIVER_CELLS + 1).toArrow()
    if len(table) > MAX_DRIVER_CELLS:
        raise ValueError(
            f"There are more than {MAX_DRIVER_CELLS} pairs of language and topic"
        )
    return table.to_pandas().set_index(keys).astype(float)


def _solve_tokens_per_weight(
    budget: float, split_by_cap: Callable[[float], tuple[float, float]]
) -> tuple[float, float]:
    """Return the tokens per unit weight that exhaust the budget, without and with capacity limits.

    Given a number of tokens per unit weight, ``split_by_cap`` returns the total capacity of the
    capped values and the total weight of the uncapped ones.
    """
    scales = [0.0]
    while True:
        capped_tokens, uncapped_weight = split_by_cap(scales[-1])
        scale = (
            float((budget - capped_tokens) / uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if not scale > scales[-1] * (1 + _TOLERANCE**2):
            return scales[:2][-1], scales[-1]
        scales.append(scale)


def _allocate_capped_budget(
    wanted: pd.Series, room: pd.Series, budget: float
) -> pd.Series:
    """Allocate the budget in proportion to ``wanted``, capping each value at its ``room``."""

    def split_by_cap(scale: float) -> tuple[float, float]:
        is_capped = wanted * scale > room
        return room[is_capped].sum(), wanted[~is_capped].sum()

    return np.minimum(wanted * _solve_tokens_per_weight(budget, split_by_cap)[1], room)


def _allocate_source_budgets(cells: DataFrame, budget: float) -> DataFrame:
    """Add each source's token target (``wanted``) and its capped allocation (``allotted``)."""
    weight = F.col("weight")
    capacity = F.col("source_room")
    sources = cells.select("source", weight, capacity).dropDuplicates(["source"])

    def split_by_cap(scale: float) -> tuple[float, float]:
        is_capped = weight * scale > capacity
        sums = F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        return sources.agg(*map(F.zeroifnull, sums)).first()

    uncapped_scale, scale = _solve_tokens_per_weight(budget, split_by_cap)
    allocation = F.least(weight * scale, capacity)
    return cells.withColumns(
        {"wanted": weight * uncapped_scale, "allotted": allocation}
    )


def _fit_source_rates(cells: DataFrame, factors: pd.Series) -> DataFrame:
    """Fit rates that, once capped, meet each source's allocation given the (lang, topic) factors.

    A source's cells reach capacity in descending factor order. Each cell yields a candidate source
    factor, assuming that only the preceding cells are capped. A wrong assumption underestimates
    the factor, so the largest candidate is correct.
    """
    rows = [(*pair, factor) for pair, factor in factors.items()]
    factor_lookup = create_small_dataframe(
        cells.sparkSession, rows, "lang string, topic string, factor double"
    )
    source_window = Window.partitionBy("source")
    preceding_window = source_window.orderBy(
        F.desc("factor"), *_LANG_TOPIC_KEYS
    ).rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = source_window.orderBy("factor", *map(F.desc, _LANG_TOPIC_KEYS))
    factor = F.when(F.col("room") > 0, F.col("factor"))
    remaining = F.col("allotted") - F.zeroifnull(F.sum("room").over(preceding_window))
    candidate = F.try_divide(
        remaining, F.sum(F.col("n_tokens") * factor).over(reverse_window)
    )
    return (
        cells.join(F.broadcast(factor_lookup), _LANG_TOPIC_KEYS)
        .withColumn("guess", candidate)
        .withColumn("rate", F.zeroifnull(factor * F.max("guess").over(source_window)))
    )


def _fit_lang_topic_factors(
    totals: pd.DataFrame, targets: Mapping[str, pd.Series], factors: pd.Series
) -> tuple[pd.Series, float]:
    """Rake totals by pool, language and topic within capacity, preserving each pool's token count.

    Returns the updated factors and the largest gap, before the update, between a share and its
    capacity-adjusted target.
    """
    if not (total_tokens := totals["drawn"].sum()):
        return factors, 0.0
    marginals = {
        level: _allocate_capped_budget(
            target, totals["room"].groupby(level).sum(), total_tokens
        )
        for level, target in targets.items()
    }
    sampled = {
        level: totals["drawn"].groupby(level).sum() for level in (*targets, "pool")
    }
    error = (
        max((sampled[level] - marginals[level]).abs().max() for level in targets)
        / total_tokens
    )
    marginals["pool"] = sampled["pool"]
    group_ids = {
        level: target.index.get_indexer(totals.index.get_level_values(level))
        for level, target in marginals.items()
    }
    requested = totals[["open_asked", "full_asked"]].to_numpy().T
    capacity = totals[["open_room", "full_room"]].to_numpy().T
    multipliers = {level: 1.0 for level in marginals}
    for _ in range(_STEPS_PER_SWEEP):
        max_change = 0.0
        for level, target in marginals.items():
            actual = np.bincount(
                group_ids[level],
                np.minimum(requested, capacity).sum(axis=0),
                len(target),
            )
            ratio = np.divide(
                target.to_numpy(), actual, out=np.ones(len(actual)), where=actual > 0
            )
            requested, multipliers[level] = (
                requested * ratio[group_ids[level]],
                multipliers[level] * ratio,
            )
            max_change = max(max_change, np.abs(ratio - 1).max())
        # Conflicting targets make the factors diverge.
        drift = max(
            np.abs(np.log(multiplier)).max() for multiplier in multipliers.values()
        )
        if drift > np.log(_MAX_FACTOR) or max_change < _TOLERANCE**2:
            break
    for level, target in targets.items():
        factors = factors.mul(pd.Series(multipliers[level], target.index), level=level)
    return factors, error


def _log_target_shortfalls(
    raked: DataFrame, totals: pd.Series, targets: Mapping[str, pd.Series]
) -> None:
    """Log every value that falls short of its target, and the total excess in each dimension."""
    logger = logging.getLogger(__name__)
    sampled = F.col("drawn")
    target = F.col("wanted")

    def log_deviations(
        level: str, shortfalls: Iterator[tuple], n_over: int, excess: float
    ) -> None:
        cause = "The targets conflict with each other or with max_copies"
        for shortfall in shortfalls:
            logger.warning(
                "%s: %s %r gets %.1f of %.1f tokens", cause, level, *shortfall
            )
        if n_over:
            logger.warning(
                "%s: %d values of %s get %.1f tokens more", cause, n_over, level, excess
            )

    low, high = 1 - _REPORTED_MISS, 1 + _REPORTED_MISS
    aggregates = F.sum(sampled).alias("drawn"), F.max(target).alias("wanted")
    sources = raked.groupBy("source").agg(*aggregates)
    is_under = sampled < low * target
    source_excess = F.when(sampled > high * target, sampled - target)
    n_under, *excess_stats = sources.agg(
        F.count_if(is_under), F.count(source_excess), F.sum(source_excess)
    ).first()
    log_deviations(
        "source",
        sources.where(is_under).toLocalIterator() if n_under else iter(()),
        *excess_stats,
    )
    for level, marginal in targets.items():
        actual = totals.groupby(level).sum()
        under_mask, excess = (
            actual < low * marginal,
            (actual - marginal)[actual > high * marginal],
        )
        log_deviations(
            level,
            zip(marginal.index[under_mask], actual[under_mask], marginal[under_mask]),
            len(excess),
            excess.sum(),
        )


def _token_capacity(mixture: Mixture) -> Column:
    """Return the maximum number of tokens that may be sampled from a cell."""
    is_included = F.col("weight") > 0
    for level, target in zip(_LANG_TOPIC_KEYS, (mixture.languages, mixture.topics)):
        if isinstance(target, Mapping):
            is_included &= F.col(level).isin(
                [value for value in target if target[value] > 0]
            )
    return F.when(is_included, F.col("n_tokens") * float(mixture.max_copies)).otherwise(
        0.0
    )


def rake_sampling_rates(cells: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute a sampling ``rate`` for each cell from (source, lang, topic, n_tokens) rows.

    Each sweep fits every source on the cluster, then languages and topics on the driver, where
    sources are hashed into pools to bound the table size. Both steps respect ``max_copies``, so a
    capped cell's shortfall is redistributed to the others. If the corpus lacks the cells to meet
    all three targets, source targets take priority. Every shortfall is logged.
    """
    cells = (
        cells.groupBy(*_STRATUM_KEYS)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .where("n_tokens > 0")
        .withColumn("weight", _source_weight(mixture.sources))
        .withColumn("room", _token_capacity(mixture))
        .withColumn("source_room", F.sum("room").over(Window.partitionBy("source")))
    )
    cells = materialize(cells, "cells")
    corpus_tokens = _collect_totals(cells, tokens=F.col("n_tokens"))["tokens"]
    budget = mixture.token_share * corpus_tokens.sum()
    targets = {
        level: budget * _shares(corpus_tokens.groupby(level).sum(), target)
        for level, target in zip(_LANG_TOPIC_KEYS, (mixture.languages, mixture.topics))
    }
    cells = _allocate_source_budgets(cells, budget)
    pool = F.pmod(
        F.hash("source"), F.lit(MAX_DRIVER_CELLS // max(len(corpus_tokens), 1))
    ).alias("pool")
    requested = F.col("n_tokens") * F.col("rate")
    capacity = F.col("room")
    state_columns = {
        f"{state}_{name}": F.when(condition, tokens)
        for state, condition in (
            ("open", requested < capacity),
            ("full", requested >= capacity),
        )
        for name, tokens in (("asked", requested), ("room", capacity))
    }
    factors = corpus_tokens * 0.0 + 1
    previous_error = np.inf
    for _ in range(_MAX_SWEEPS):
        raked = _fit_source_rates(cells, factors).withColumn(
            "drawn", F.least(requested, capacity)
        )
        totals = _collect_totals(
            raked, pool, drawn=F.col("drawn"), room=capacity, **state_columns
        )
        factors, error = _fit_lang_topic_factors(totals, targets, factors)
        if not min(error, abs(previous_error - error)) > _TOLERANCE:
            break
        previous_error = error
    _log_target_shortfalls(raked, totals["drawn"], targets)
    rate = F.least(F.col("rate"), F.lit(float(mixture.max_copies)))
    return materialize(raked.select(*_STRATUM_KEYS, rate.alias("rate")), "rates")


def _annotate_documents(
    docs: DataFrame, mixture: Mixture, topic: Column | None, tokens: Column | None
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    profile = text_profile()
    sampling_hash = F.xxhash64(F.lit(mixture.seed), id_column(), text_column())
    return docs.select(
        F.struct("*").alias("document"),
        id_column(),
        label_column("source", "source"),
        label_column("lang", "lang"),
        label_column(profile["topic"] if topic is None else topic, "topic"),
        F.zeroifnull(profile["tokens"] if tokens is None else tokens).alias("n_tokens"),
        (F.shiftrightunsigned(sampling_hash, 11) / 2.0**53).alias("draw"),
    )


def _sample_copy_counts(annotated: DataFrame, mixture: Mixture) -> DataFrame:
    return (
        annotated.join(rake_sampling_rates(annotated, mixture), _STRATUM_KEYS, "left")
        .withColumn("rate", F.zeroifnull("rate"))
        .withColumn("copies", F.floor(F.col("rate") + F.col("draw")))
    )


def build_mixing_plan(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    topic: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return doc_id, source, lang, topic, n_tokens, sampling ``rate`` and ``copies`` for every row.

    ``topic`` and ``tokens`` default to the ``text_profile`` fields. A null source, language or
    topic is treated as its own value, the empty string. A cell without tokens has rate 0. Sampling
    hashes the seed, id and text, so it is reproducible on any cluster and identical for duplicate
    rows.
    """
    profiles = materialize(
        _annotate_documents(docs, mixture, topic, tokens).drop("document"), "profiles"
    )
    return _sample_copy_counts(profiles, mixture).select(
        "doc_id", *_STRATUM_KEYS, "n_tokens", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    topic: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row with all its columns, repeated by its ``build_mixing_plan`` copy count."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    sampled = _sample_copy_counts(
        _annotate_documents(docs, mixture, topic, tokens), mixture
    )
    return sampled.select("document", copies).select("document.*")

"""Tests for the language and quality classifiers, using held-out data and synthetic corpora."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.llm import queries
from airloom.llm.documents import url_host, url_section
from airloom.llm.language import identify_languages, train_language_model
from airloom.llm.quality import estimate_priors, score_quality, with_posteriors
from airloom.llm.quality_model import train_quality_model
from tests.comparison import assert_rows_equal, to_records, to_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    prose,
    table,
    generate_words,
)

SCORES_SCHEMA = "host string, path string, evidence double"


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa", "aa", "bb", "cc"] * 10
    rows = [
        (seed, prose(seed, 200, lang), lang, None)
        for seed, lang in enumerate(languages)
    ]
    edge_cases = [
        (50, None, "aa", None),
        (51, "12 34", "digits", None),
        (52, "καλημέρα", None, None),
    ]
    return table(spark, rows + edge_cases, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def language_model(labelled):
    return train_language_model(labelled)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    docs = queries.load(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_id(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    total, correct = held_out_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert 0.15 < total / docs.count() < 0.35 and correct / total > 0.97


def test_splits_multilingual_text_into_language_spans(spark, language_model):
    word_counts = {"aa": 20, "bb": 150, "cc": 1}
    parts = [
        (lang, " ".join(generate_words(size, size, lang)))
        for lang, size in word_counts.items()
    ]
    text = "😀 " + ", ".join(part for _, part in parts)
    (result,) = to_records(identify_languages(documents(spark, [text]), language_model))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in result["spans"]
    ] == parts
    letter_counts = [len(part.replace(" ", "")) for _, part in parts]
    assert (result["lang_pred"], result["score"]) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_single_word_language_span(spark, language_model):
    docs = documents(spark, [f"{prose(1)} schungberpfö {prose(2)}"])
    for penalty, span_count in ((12, 1), (1, 3)):
        assert (
            len(identify_languages(docs, language_model, penalty).first().spans)
            == span_count
        )


def test_language_id_handles_no_letters_and_unknown_scripts(spark, language_model):
    assert language_model.languages == ("aa", "bb", "cc")
    predictions = identify_languages(
        documents(spark, [None, "", "1 + 2 ́", "καλημέρα"]), language_model
    )
    expected = [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "aa", 1 / 3)]
    assert_rows_equal(predictions.drop("spans"), expected)


def test_training_rejects_too_many_languages_and_allows_zero(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled, max_languages=2)
    predictions = identify_languages(
        labelled, train_language_model(labelled.filter("lang IS NULL"))
    )
    assert_rows_equal(predictions.select("lang_pred", "score").distinct(), [("und", 0)])


def test_quality_model_accuracy_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        queries.load(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    )
    held_out_df = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    assert (
        held_out_df.selectExpr("avg(int((p_junk < 0.5) = (quality = 1)))").first()[0]
        > 0.93
    )


def test_learns_junk_and_toxicity_from_capped_label_sample(spark):
    """The toxic word "grobnak" and the junk text are synthetic."""
    corruptions = {
        0: lambda text: text.replace(" ", " | "),
        1: lambda text: f"{text.split()[0]} " * 50,
        2: lambda text: f"{text} grobnak",
    }
    texts = [corruptions.get(n % 8, str)(prose(n, 40 + n % 50)) for n in range(1200)]
    rows = [(n, text, "aa", None) for n, text in enumerate([*texts, None, " . "])]
    labels = [
        (n, int(n % 8 > 1), int(n % 8 == 2) if n % 5 else None) for n in range(600)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    invalid_labels = [(5000, 0, 1), (None, 0, 0), (603, None, None)]
    model = train_quality_model(
        docs, table(spark, labels + invalid_labels, LABELS_SCHEMA), max_examples=400
    )
    retained_ids = {
        row[0] for row in to_tuples(score_quality(docs, model).filter("kept"))
    }
    assert retained_ids == {n for n in range(1200) if n % 8 > 2}


def test_detects_single_unseen_variant_of_toxic_word(spark):
    """Toxic training examples contain several toxic words. The stems and suffixes are synthetic."""
    rng = random.Random(3)
    stems = ["grob", "fizz", "wump", "blax", "zorf", "quib"]

    def generate_toxic_words(count: int) -> str:
        return " ".join(
            stem + rng.choice(["nak", "et"]) for stem in rng.sample(stems, count)
        )

    train_texts = [
        f"{prose(n, 40 + n % 50)} {generate_toxic_words(3 * (n % 5 == 0))}"
        for n in range(600)
    ]
    test_texts = [
        f"{prose(stem, 60)} {word}"
        for stem in stems
        for word in (f"{stem}ish", "harmless")
    ]
    docs = table(
        spark,
        [(n, text, "aa", "") for n, text in enumerate(train_texts + test_texts)],
        DOCUMENTS_SCHEMA,
    )
    labels = table(spark, [(n, 1, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA)
    scores = score_quality(docs, train_quality_model(docs, labels)).filter(
        "doc_id >= 600"
    )
    assert_rows_equal(
        scores.select("doc_id", "kept"), [(n, n % 2 == 1) for n in range(600, 612)]
    )


def test_estimated_priors_recover_generating_parameters(spark):
    rng, path_stats = np.random.default_rng(1), []
    for host, host_rate in enumerate(rng.beta(0.7 * 10, 0.3 * 10, 600)):
        for rate in rng.beta(host_rate * 30, (1 - host_rate) * 30, 6):
            size = int(rng.integers(1, 200))
            successes = float(rng.binomial(size, rate))
            path_stats.append((str(host), float(size), successes, successes))
    schema = "host string, n double, total double, squares double"
    priors = estimate_priors(table(spark, path_stats, schema))
    assert priors.mean == pytest.approx(0.7, abs=0.02)
    assert (priors.host_strength, priors.path_strength) == pytest.approx(
        (10, 30), rel=0.15
    )


def test_ambiguous_document_shrinks_toward_site_mean_by_sample_size(spark):
    rng = random.Random(2)
    background_sites = {
        (str(n), path): (60, n / 25 + rng.random() / 5)
        for n in range(20)
        for path in "ab"
    }
    test_sites = {
        ("spam", "big"): (200, 0),
        ("spam", "new"): (0, 0),
        ("tiny", "a"): (1, 0),
        ("unseen", "a"): (0, 0),
        ("fine", "big"): (200, 1),
    }
    rows = [
        (*site, float(rng.random() < rate))
        for site, (size, rate) in (background_sites | test_sites).items()
        for _ in range(size)
    ]
    scored_df = with_posteriors(
        table(spark, [*rows, *((*site, 0.5) for site in test_sites)], SCORES_SCHEMA)
    )
    posteriors = {
        row[:2]: row[-1] for row in to_tuples(scored_df.filter("evidence = 0.5"))
    }
    assert sorted(posteriors, key=posteriors.get) == list(test_sites)
    assert (
        posteriors["unseen", "a"] == pytest.approx(0.5)
        and 0.25 < posteriors["tiny", "a"]
    )
    assert posteriors["spam", "big"] < 0.05 and posteriors["fine", "big"] > 0.95


def test_parses_url_host_and_section(spark):
    urls = [
        "HTTPS://me@Blog.Example.org:8/news/a?x=/y/",
        "//example.org/page",
        "no url",
        None,
    ]
    parts = documents(spark, urls).select(
        url_host(F.col("text")), url_section(F.col("text"))
    )
    expected = [
        ("blog.example.org", "news"),
        ("example.org", ""),
        (None, ""),
        (None, None),
    ]
    assert_rows_equal(parts, expected)

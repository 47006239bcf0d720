"""Decontamination tests that inject synthetic benchmark items into synthetic documents."""

import random

import numpy as np
import pytest

from airloom.llm import queries
from airloom.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_items,
)
from airloom.sources.tables import table_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    query_duckdb,
    documents,
    prose,
    table,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "words_per_index", [1_000_000, 600], ids=["one index", "shards"]
)
def test_detects_item_at_any_document_offset(spark, words_per_index):
    items = [
        (n, prose(f"item {n}", size))
        for n, size in enumerate([4, 12, 32, 33, 64, 300] * 3)
    ]
    texts = [
        f"{prose(n, n)} {items[n % 18][1]} {prose(-n, n % 3 * 70)}" for n in range(200)
    ]
    docs = documents(spark, [*texts, *(prose(f"clean {n}", 500) for n in range(100))])
    benchmark = split_items(table(spark, items, BENCHMARK_SCHEMA))
    leaks = find_leaks(docs, benchmark, words_per_index=words_per_index)
    assert_rows_equal(leaks, [(n, n % 18, 1, 1, 1) for n in range(200)])
    clean_df = drop_contaminated(docs, benchmark, words_per_index=words_per_index)
    assert_rows_equal(clean_df.select("doc_id"), [[n] for n in range(200, 300)])


def test_single_index_scans_once_and_empty_benchmark_keeps_all_rows(spark, sample_dir):
    docs = spark.read.parquet(table_path(sample_dir, "documents"))
    clean_df = drop_contaminated(
        docs, table(spark, [(1, prose("item"), None)], ITEMS_SCHEMA)
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == plan.count("is_clean") == 1 and "Exchange" not in plan
    )
    assert (
        clean_df.count()
        == drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count()
        == docs.count()
    )


def test_matches_word_sequences_rather_than_bag_of_words(spark):
    question = generate_words("question", 20)
    answer = generate_words("answer", 20)
    items = [
        (1, " ".join(question), " ".join(answer)),
        (2, "ka", "lo"),
        (3, None, None),
    ]
    distractors = [(10 + n, prose(f"other {n}", 20), prose(n, 5)) for n in range(30)]
    variants = [
        [word.upper() + "’," for word in question + answer],
        question,
        answer,
        question[:10] + ["changed"] + question[11:] + answer,
        question[10:] + answer[:10],
        sorted(question + answer),
        question[:8],
        ["ka", "lo"],
    ]
    docs = documents(
        spark,
        [f"{prose(1)} zz {' '.join(variant)} zz {prose(2)}" for variant in variants],
    )
    assert_rows_equal(
        find_leaks(docs, table(spark, items + distractors[3:], ITEMS_SCHEMA)).drop(
            "score"
        ),
        [(0, 1, 1, 1), (1, 1, 1, 0), (2, 1, 0, 1), (3, 1, 0.95, 1), (4, 1, 0.5, 0.5)],
    )


def test_detects_short_questions_and_minimum_length_excerpts_at_any_offset(spark):
    texts = [
        generate_words(f"item {n}", size) for n, size in enumerate([32, 33, 64, 100])
    ]
    items = [
        (n, " ".join(text[:10]), " ".join(text[10:])) for n, text in enumerate(texts)
    ]
    excerpts = [
        (n, t[i : i + 13]) for n, t in enumerate(texts) for i in range(len(t) - 12)
    ]
    excerpts += [(n, text[:10]) for n, text in enumerate(texts)]
    contaminated_texts = [
        f"{prose(n, n)} zz {' '.join(words)} zz {prose(-n)}"
        for n, (_, words) in enumerate(excerpts)
    ]
    docs = documents(spark, contaminated_texts)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id")
    assert_rows_equal(leaks, [(n, item_id) for n, (item_id, _) in enumerate(excerpts)])
    assert drop_contaminated(docs, benchmark).isEmpty()


def reference_overlaps(text: list[str], item: list[str], rule: LeakRule) -> list[tuple]:
    """Return the overlaps of each passage that leaks the item, computed without an index."""
    results = []
    for start in range(0, max(len(text) - 32, 1), 64):
        window = text[max(start - len(item), 0) : start + 96 + len(item)]
        trigrams = set(zip(window, window[1:], window[2:]))
        matched = np.zeros(len(item), bool)
        for i in range(len(item) - 2):
            matched[i : i + 3] |= tuple(item[i : i + 3]) in trigrams
        if overlaps := rule.overlaps(matched, len(item) // 2):
            results.append(overlaps)
    return results


@pytest.mark.parametrize(
    "rule, words_per_index",
    [(LeakRule(), 1_000_000), (LeakRule(min_run=5, min_words=4), 300)],
)
def test_retrieval_matches_brute_force_on_fragmented_leaks(
    spark, rule, words_per_index
):
    rng = random.Random(1)
    prefix = generate_words("opening", 5)
    items = [
        prefix + generate_words(n, size)
        for n, size in enumerate([0, 3, 7, 9, 15, 27, 40, 150] * 2)
    ]
    items += [["ka", "lo"] * 9, generate_words("short", 4)]
    texts = [[], ["ka"], ["ka", "lo", "ka"]]
    for n in range(200):
        item, text, offset = (
            items[n % len(items)],
            generate_words(f"text {n}", n % 64),
            0,
        )
        while offset < min(len(item), 40):
            size, gap = rng.randint(2, 7), rng.choice([1, 1, 5, 30, 100])
            text += item[offset : offset + size] + generate_words((n, offset), gap)
            offset += size
        texts.append(text)
    expected = [
        (doc_id, item_id, *np.max(overlaps, axis=0).tolist())
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlaps := reference_overlaps(text, item, rule))
    ]
    benchmark = table(
        spark, [(n, " ".join(item), "") for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    leaks = find_leaks(
        documents(spark, map(" ".join, texts)), benchmark, rule, words_per_index
    )
    assert len(expected) > 100
    assert_rows_equal(leaks.drop("score"), expected)


def test_item_does_not_match_across_document_boundaries(spark):
    item = generate_words("item", 12)
    docs = documents(spark, [" ".join(item[:6]), " ".join(item[6:])]).coalesce(1)
    assert find_leaks(
        docs, table(spark, [(1, " ".join(item), "")], ITEMS_SCHEMA)
    ).isEmpty()


def test_splits_items_at_last_question_mark_or_answer_marker(spark):
    texts = ["Why? Really? Yes", "Sum 1 and 2.\nANSWER: 3", "Go on", None]
    assert_rows_equal(
        split_items(table(spark, enumerate(texts), BENCHMARK_SCHEMA)).drop("item_id"),
        [
            ("Why? Really?", " Yes"),
            ("Sum 1 and 2.\nANSWER:", " 3"),
            ("Go on", ""),
            ("", ""),
        ],
    )


def test_drops_contaminated_rows_with_duplicate_or_null_ids(spark):
    item = prose("item", 30)
    clean_rows = [(None, prose(1)), (2, None), (3, "")]
    docs = table(
        spark,
        [(None, item), (1, item), (1, item), *clean_rows],
        "doc_id long, text string",
    )
    assert_rows_equal(
        drop_contaminated(docs, table(spark, [(None, item, None)] * 2, ITEMS_SCHEMA)),
        clean_rows,
    )


def test_contamination_flags_match_substring_search_on_sample_corpus(spark, sample_dir):
    reference_sql = """SELECT doc_id, EXISTS (
        SELECT * FROM benchmark WHERE contains(lower(documents.text), lower(benchmark.text)))
        FROM documents"""
    actual = queries.decontamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_rows_equal(actual, query_duckdb(reference_sql, sample_dir))

"""Tests for exact, near-duplicate and substring deduplication against brute-force references."""

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airloom.llm import queries
from airloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from airloom.llm.fingerprints import exchange_fingerprints
from airloom.llm.minhash import MinHash
from airloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from airloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    query_duckdb,
    documents,
    replace_random_words,
    prose,
    table,
    generate_words,
)

TEXTS_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_dedup, queries.EXACT_DUPLICATES_SQL, id="exact"),
        pytest.param(queries.near_dedup, queries.NEAR_DUPLICATES_SQL, id="near"),
    ],
)
def test_dedup_matches_reference_sql_on_sample_corpus(spark, sample_dir, query, sql):
    assert_rows_equal(query(spark, sample_dir), query_duckdb(sql, sample_dir))


def test_fingerprint_exchange_has_few_false_positives_and_full_recall_after_repartition(
    spark,
):
    df = spark.range(0, 30_000, 1, 5).select(
        "id",
        F.xxhash64(F.expr("CASE WHEN id % 3 = 0 THEN 0 ELSE id % 27000 END")).alias(
            "hash"
        ),
    )

    def extract_hashes(batches):
        return (batch["hash"].to_numpy() for batch in batches)

    exchange = exchange_fingerprints(df, extract_hashes, 30_000)

    def filter_candidates(batches):
        is_candidate = exchange.suspect_test()
        return (
            batch.filter(is_candidate(batch["hash"].to_numpy())) for batch in batches
        )

    duplicate_ids = {n for n in range(30_000) if n % 3 == 0 or n % 27_000 < 3000}
    candidates, repartitioned_candidates = (
        set(
            input_df.mapInArrow(filter_candidates, df.schema)
            .toArrow()["id"]
            .to_pylist()
        )
        for input_df in (df, df.repartition(7))
    )
    assert (
        duplicate_ids <= candidates <= repartitioned_candidates
        and len(candidates - duplicate_ids) < 100
    )


@pytest.mark.parametrize(
    "false_rate", [1 / 256, 50], ids=["usual", "all fingerprints collide"]
)
def test_exact_duplicates_require_identical_bytes(spark, false_rate):
    texts = [
        "a",
        "a ",
        "A",
        "a",
        None,
        "",
        "é",
        "é",
        "a",
        "b" * 3_000_000,
        "b" * 3_000_000,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matching_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                matching_ids[-1],
                len(matching_ids),
                doc_id == matching_ids[-1],
                digest,
            )
        )
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), false_rate), expected
    )


def test_exact_dedup_handles_duplicate_rows_and_null_ids(spark):
    docs = table(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], TEXTS_SCHEMA
    )
    assert_rows_equal(
        find_exact_duplicates(docs).drop("text_sha256"),
        [*[(1, 1, 3, True), (None, None, 2, True)] * 2, (None, 1, 3, False)],
    )
    assert_rows_equal(drop_exact_duplicates(docs), [(1, "a"), (None, "b")])


def reference_components(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= 75 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("block_size", [256, 8], ids=["one block", "many blocks"])
def test_near_duplicate_clusters_match_all_pairs_comparison(spark, block_size):
    base = prose("base", 150)
    source_words = generate_words("river", 400)
    passage = prose("passage", 64)
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 9) for seed in range(120)),
        *(" ".join(source_words[start : start + 100]) for start in range(0, 300, 12)),
        *(f"{passage} {prose(seed, seed % 30)}" for seed in range(40)),
        *[base.upper().replace(" ", "\t\n")] * 30,
        *(
            None,
            "",
            " \n",
            "",
            "a b",
            "A  b",
            "b a",
            "a b c d",
            "a b c d e",
            "É",
            "é",
            "a\xa0b",
        ),
        *("ha " * count for count in (4, 5, 50_000)),
    ]
    random.Random(1).shuffle(texts)
    actual = find_near_duplicates(documents(spark, texts), block_size=block_size)
    assert_rows_equal(actual, reference_components(texts))


def test_jaccard_threshold_is_inclusive(spark):
    texts = []
    for pair in range(300):
        unique_words = [f"{pair}-{i}" for i in range(84)]
        texts += [" ".join(unique_words), " ".join(unique_words[: 64 - pair % 2])]
    duplicates_df = (
        find_near_duplicates(documents(spark, texts))
        .filter("NOT kept")
        .select("doc_id")
    )
    assert_rows_equal(duplicates_df, [[doc_id] for doc_id in range(1, 600, 4)])


def test_minhash_collisions_are_binomial_as_match_threshold_assumes():
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{n}-{i}" for i in range(size))
        for n in range(4000)
        for size in (30, 40)
    ]
    terms = minhash.terms(*minhash.shingle_sets(pa.array(texts)))
    collisions = (terms[::2] == terms[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.75, abs=0.3)
    assert collisions.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.1)


def test_near_dedup_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(1)), (2, f"{prose(1)} more")]
    assert_rows_equal(
        drop_near_duplicates(table(spark, [*rows, rows[-1]], TEXTS_SCHEMA)), rows[:3]
    )


def reference_deduplication(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained_bytes))
    return results


@pytest.mark.parametrize(
    ("width", "runs_per_bucket"), [(100, 2048), (100, 3), (17, 2), (2, 2048)]
)
def test_substring_dedup_matches_brute_force(spark, width, runs_per_bucket):
    rng = random.Random(2)
    source = prose("source", 400, "bb")
    snippets = [
        source[:99],
        source[:100],
        source[:101],
        source[200:270],
        source[300:900],
        "é" * 80,
    ]
    texts = [
        *(
            "".join(rng.choices(snippets + generate_words(seed, 4), k=5))
            for seed in range(150)
        ),
        *(
            None,
            "",
            "a" * 99,
            "a" * 100,
            "a" * 101,
            "xyz" * 5000,
            "\0" * 300,
            "q" * 60,
            "q" * 60,
        ),
        prose("long", 100_000) + source,
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    actual = remove_duplicate_substrings(
        table(spark, rows, TEXTS_SCHEMA), width, runs_per_bucket
    )
    assert sorted(to_tuples(actual.drop("text"))) == reference_deduplication(
        rows, width
    )


def test_substring_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    reference_rows = reference_deduplication(
        query_duckdb("SELECT doc_id, text FROM documents", sample_dir), 100
    )
    assert_rows_equal(
        queries.suffix_dedup(spark, sample_dir),
        [
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
            for doc_id, size, spans, retained_bytes in reference_rows
        ],
    )


def test_substring_dedup_handles_duplicate_rows_and_null_ids(spark):
    first, second = f"{prose(1)}é", f"{prose(1)}è"
    rows = [(None, first), (1, first), (2, second), (1, first), (2, second)]
    expected = [*rows[:2], rows[1], *[(2, "\N{REPLACEMENT CHARACTER}")] * 2]
    assert_rows_equal(
        remove_duplicate_substrings(table(spark, rows, TEXTS_SCHEMA)).select(
            "doc_id", "text"
        ),
        expected,
    )

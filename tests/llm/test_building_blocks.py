"""Test the array and graph algorithms against naive reference implementations."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm import golomb
from airloom.llm.arrays import ByteReader, counts_to_offsets
from airloom.llm.batches import iter_chunks
from airloom.llm.components import find_connected_components
from airloom.llm.deep_shallow import rank_suffixes
from airloom.llm.logistic import fit_logistic, sigmoid
from airloom.llm.minhash import InvertedIndex
from airloom.llm.viterbi import decode_spans
from airloom.llm.wand import BlockMaxIndex
from airloom.llm.words import SCRIPTS, tokenize_by_script, tokenize_by_whitespace
from tests.comparison import assert_rows_equal
from tests.llm.corpus import table

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def factorize(items) -> list[int]:
    """Encode the items as integer codes, assigned in order of first appearance."""
    codes = {}
    return [codes.setdefault(item, len(codes)) for item in items]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, golomb.MAX_VALUE) | st.integers(0, 9), min_size=1))
)
def test_golomb_coding_round_trips(sequences):
    def encode(batch: list[list[int]]) -> pa.Array:
        values = np.array(
            [value for sequence in batch for value in sorted(sequence)], np.int64
        )
        return golomb.encode(values, np.array([*map(len, batch)], np.int64))

    values, counts = golomb.decode(
        pa.concat_arrays([encode(sequences[:1]), encode(sequences[1:])])
    )
    assert counts.tolist() == [*map(len, sequences)]
    assert values.tolist() == [
        value for sequence in sequences for value in sorted(sequence)
    ]


def test_golomb_bits_per_value_is_close_to_entropy():
    values = np.sort(np.random.default_rng(1).integers(0, 10**8, 10_000))
    (encoded,) = golomb.encode(values, np.array([len(values)])).to_pylist()
    assert 8 * len(encoded) / len(values) < math.log2(math.e * 10**4) + 0.2


@deterministic_settings
@given(st.lists(st.none() | st.text("aAb\0É \t\n\v\xa0😀", max_size=30), min_size=2))
def test_whitespace_token_hashes_match_iff_tokens_match(texts):
    tokens = tokenize_by_whitespace(pa.array(texts, pa.string()).slice(1))
    expected = [(text or "").encode().lower().split() for text in texts[1:]]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert factorize(tokens.hashes.tolist()) == factorize(
        token for doc in expected for token in doc
    )


def test_tokenize_by_script_splits_at_script_boundaries():
    tokens = tokenize_by_script(pa.array(["Éa-éA’s 42мир", None, "😀漢字"]))
    expected_scripts = "Latin Latin Latin Digit Cyrillic Han Han".split()
    assert [SCRIPTS[script_id] for script_id in tokens.scripts] == expected_scripts
    assert tokens.counts.tolist() == [5, 0, 2] and tokens.starts.tolist() == [
        0,
        3,
        6,
        8,
        10,
        14,
        15,
    ]
    assert factorize(tokens.hashes.tolist()) == [0, 0, 1, 2, 3, 4, 5]


def test_iter_chunks_does_not_split_or_drop_rows():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "d", "e", ""]})
    assert [
        len(chunk) for chunk in iter_chunks([batch, batch.slice(0, 0)], limit=10)
    ] == [3, 3]


@deterministic_settings
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 12, b"a"])), st.integers(1, 70)
)
def test_deep_shallow_sort_orders_suffixes_lexicographically(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    reader = ByteReader(np.frombuffer(data, np.uint8))
    ranks = rank_suffixes(
        reader, starts, np.full(len(starts), depth), starts % 2, shallow=8
    )
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    assert [keys[i] for i in np.argsort(ranks)] == sorted(keys)
    assert factorize(ranks.tolist()) == factorize(keys)


@pytest.mark.parametrize("penalty", [0.5, 6, 300])
def test_chunked_viterbi_finds_optimal_path(penalty):
    lengths = [1, 700, 63, 64, 2, 300]
    offsets = counts_to_offsets(lengths)
    scores = (
        np.random.default_rng(2).integers(-4, 1, (offsets[-1], 3)).astype(np.float32)
    )
    best_score = 0
    for start, end in pairwise(offsets):
        path_scores = np.zeros(3)
        for token_scores in scores[start:end]:
            path_scores = (
                np.maximum(path_scores, path_scores.max() - penalty) + token_scores
            )
        best_score += path_scores.max()

    span_starts, labels = decode_spans(scores, offsets[:-1], penalty)
    path = np.repeat(labels, np.diff(span_starts, append=len(scores)))
    assert set(offsets[:-1]) <= set(span_starts)
    assert (
        scores[np.arange(len(path)), path].sum()
        - penalty * (len(span_starts) - len(lengths))
        == best_score
    )


@pytest.mark.parametrize("entries", [1, 8, 200])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 2.0])
def test_block_max_wand_matches_exhaustive_scoring(entries, threshold):
    rng = np.random.default_rng(3)
    term_freqs = 1 / np.arange(1, 301)
    weights = rng.random((entries, 300)) * (rng.random((entries, 300)) < 3 * term_freqs)
    weights /= weights.sum(axis=1, keepdims=True)
    queries = rng.choice(300, (400, 40), p=term_freqs / term_freqs.sum())
    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0])

    *match_indices, scores = index.search(
        index.cursors(queries.ravel()).reshape(queries.shape), threshold
    )
    expected_scores = np.array(
        [weights[:, np.unique(terms)].sum(axis=1) for terms in queries]
    )
    assert sorted(zip(*match_indices)) == list(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert scores == pytest.approx(expected_scores[*match_indices])


@pytest.mark.parametrize("needed", [1, 30, 36, 64, 65])
def test_prefix_filter_and_skip_merge_find_all_matches(needed):
    rng = np.random.default_rng(4)
    terms = rng.integers(0, 2, (120, 64)) + 2 * np.arange(64)
    index = InvertedIndex(terms.ravel(), np.full(120, 64))
    is_candidate = rng.random(100) < 0.8
    for doc in range(120):
        expected = np.flatnonzero(
            ((terms[:100] == terms[doc]).sum(axis=1) >= needed) & is_candidate
        )
        assert sorted(index.matches(doc, is_candidate, needed)) == expected.tolist()


def test_logistic_regression_recovers_coefficients_from_soft_labels():
    features = np.random.default_rng(5).normal(size=(500, 3))
    targets = sigmoid(features @ [2, 0, -1] + 0.5)
    assert fit_logistic(features, targets) == pytest.approx([2, 0, -1, 0.5], abs=0.01)


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(6).sample(range(-40, 40), 80)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 200)),
        *[(1000, 1001)] * 3,
    ]
    actual = find_connected_components(
        table(spark, map(sorted, edges), "parent long, node long")
    )
    expected_star = [(node, 100) for node in (*range(101, 200), 900)]
    assert_rows_equal(
        actual,
        [*((node, -40) for node in range(-39, 40)), *expected_star, (1001, 1000)],
    )

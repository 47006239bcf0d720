"""Tests for PII detection. All names, numbers, addresses and credentials here are fictitious."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airloom.llm import pii, queries
from airloom.llm.pii_candidates import BASE_KINDS, find_candidate_spans
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import query_duckdb, documents, prose


def is_card_number(digits: str) -> bool:
    weighted = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(map(int, weighted)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda text, digits: is_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


FRAGMENTS = [
    *"a_@.-+ (\né٣😀019",
    "@b.c",
    "1.2.3",
    "0255",
    "256",
    "+1 555",
    "4" + "1" * 15,
    "0000",
]


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=16).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [span for span in find_candidate_spans(text) if span[0] in BASE_KINDS]
    assert actual == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", [*"a1@", "1.", "a@", "+1 ", "Ab ", "a=", "a1+", "f:", " dot "]
)
def test_repetitive_text_takes_linear_time(unit):
    assert "email" not in {
        kind for kind, *_ in find_candidate_spans(unit * 200_000 + "é 1 @")
    }


@pytest.mark.parametrize(
    "at", [" at ", " AT ", " At ", " [At] ", "(aT)", "[at)", " (at] "]
)
@pytest.mark.parametrize("dot", [".", " Dot ", "[dot]"])
def test_detects_obfuscated_emails_as_candidates(at, dot):
    # The address is fictitious.
    text = f"jane{at}example{dot}com"
    assert ("contact", 0, len(text)) in find_candidate_spans(text)


def test_base_spans_match_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in query_duckdb("SELECT doc_id, text FROM documents", sample_dir):
        spans = reference_base_spans(text)
        counts = ([kind for kind, *_ in spans].count(kind) for kind in BASE_KINDS)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(queries.personal_data(spark, sample_dir).drop("spans"), expected)


def test_expectation_maximisation_identifies_uninformative_labeler():
    rng = np.random.default_rng(1)
    is_pii = rng.random(20_000) < 0.4
    pii_vote_rates = np.array([0.8, 0.7, 0.3, 0.02])
    non_pii_vote_rates = np.array([0.02, 0.03, 0.3, 0.6])
    votes = rng.random((20_000, 4)) < np.where(
        is_pii[:, None], pii_vote_rates, non_pii_vote_rates
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    posterior, reliability = pii.estimate_labeler_accuracy(
        patterns, counts, np.arange(4) < 3
    )
    assert reliability == pytest.approx([0.96, 0.94, 0.4, 0.98], abs=0.07)
    majority_predictions = votes @ [1, 1, 1, -1] > 0
    model_predictions = posterior[pattern_indices] > 0.5
    assert (
        np.mean(model_predictions != is_pii)
        < np.mean(majority_predictions != is_pii) / 2
    )


@pytest.mark.parametrize(
    "counts", [(800, 400, 0), (100_000, 3, 0), (5, 1, 100_000), (900, 2, 900)]
)
def test_non_overlapping_labelers_are_not_penalized(counts):
    votes = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 0]], bool)
    is_positive_labeler = np.arange(3) < 2
    posterior, _ = pii.estimate_labeler_accuracy(
        votes, np.array(counts), is_positive_labeler
    )
    assert (posterior > 0.5).tolist() == [True, True, False]


REDACTION_CASES = {
    "😀 mail bo@example.org, or +1 (202) 555-0143": "😀 mail <EMAIL>, or <PHONE>",
    "write to bo [at] example [dot] com today": "write to <CONTACT> today",
    "write to jane at gmail.com": "write to <CONTACT>",
    "jane [At] gmail.com": "<CONTACT>",
    "call me at 202.555.0143": "call me at <TELEPHONE>",
    "ask Dr. Okonkwo or Mary Johnson": "ask Dr. <NAME> or <NAME>",
    "and John Paul Smith came": "and <NAME> came",
    "call (202) 555-0143 now": "call <TELEPHONE> now",
    "my card is 1234 5678 9012 3456.": "my card is <ACCOUNT>.",
    "IBAN DE00 1234 5678 9012 3456 70": "IBAN <ACCOUNT>",
    "ssn 078-05-1120, born 12.03.1984": "ssn <IDENTITY>, born <BIRTHDATE>",
    'password = "hunter2!x"': 'password = "<SECRET>"',
    "she lives at 12 Alder Grove Road and": "she lives at <ADDRESS> and",
    "from 2001:db8::8a2e:370:7334 or 192.0.2.1": "from <HOST> or <IP>",
}
NON_PII_TEXTS = [
    "released on 2021-03-04 at 10:30:15 in New York",
    "order 1234567890123456 weighs 12345678 kg",
    "commit 0123456789abcdef0123456789abcdef01234567 by the James River",
    "note: nothing here; password: <your-password>",
    "",
]


def test_redacts_pii_and_preserves_similar_non_pii_text(spark):
    non_pii_texts = [*NON_PII_TEXTS, *map(prose, range(50))]
    docs = documents(spark, [*REDACTION_CASES, *non_pii_texts, None])
    annotated_df = pii.find_personal_data(docs).join(docs, "doc_id").orderBy("doc_id")
    redacted_rows = to_tuples(
        annotated_df.select(pii.redact_spans(F.col("text"), F.col("spans")))
    )
    assert [text for (text,) in redacted_rows] == [
        *REDACTION_CASES.values(),
        *non_pii_texts,
        None,
    ]

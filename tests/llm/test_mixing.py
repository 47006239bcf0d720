"""Tests that raking matches a dense reference implementation and samples meet their targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.llm import mixing
from airloom.llm.mixing import (
    Mixture,
    mix_documents,
    build_mixing_plan,
    rake_sampling_rates,
)
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, table

STRATA_SCHEMA = "source string, lang string, topic string, n_tokens long"


def test_raking_matches_dense_iterative_proportional_fitting(spark):
    tokens = np.random.default_rng(1).integers(0, 30, (4, 3, 2)) ** 2
    fitted = tokens.astype(float)
    for _ in range(500):
        for axes, exponent in (((1, 2), 0.0), ((0, 2), 0.5), ((0, 1), 1.0)):
            target_weights = tokens.sum(axes, keepdims=True) ** exponent
            fitted *= (
                target_weights / target_weights.sum() / fitted.sum(axes, keepdims=True)
            )
    nonzero_cells = list(zip(*np.nonzero(tokens)))
    strata = table(
        spark,
        [(*map(str, cell), int(tokens[cell])) for cell in nonzero_cells],
        STRATA_SCHEMA,
    )
    assert_rows_equal(
        rake_sampling_rates(strata, Mixture(0.0, 0.5, 1.0, token_share=0.25)),
        [
            (*map(str, cell), fitted[cell] * tokens.sum() / 4 / tokens[cell])
            for cell in nonzero_cells
        ],
        tolerance=1e-4,
    )


def test_sample_matches_all_three_target_marginals(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "element_at(array('web', 'web', 'web', 'books', NULL, 'spam'), int(id % 6) + 1) AS source",
        "if(id % 7 = 0 OR id % 12 = 3, 'bb', 'aa') AS lang",
        "if(id % 5 = 0 OR id % 14 = 0, 'law', 'news') AS subject",
        "10 + id % 90 AS size",
    )
    targets = {
        "source": {"web": 0.5, "books": 0.4, "": 0.1},
        "lang": {"aa": 0.6, "bb": 0.4},
        "subject": {"law": 0.5, "news": 0.5},
    }
    sample = mix_documents(
        docs, Mixture(*targets.values()), F.col("subject"), F.col("size")
    )
    sample_pdf = sample.toArrow().to_pandas().fillna("")
    budget = docs.agg(F.sum("size")).first()[0] / 2
    assert (
        list(sample_pdf.columns) == docs.columns
        and sample_pdf["doc_id"].duplicated().any()
    )
    for column, target_shares in targets.items():
        actual_shares = sample_pdf.groupby(column)["size"].sum() / budget
        assert actual_shares.to_dict() == pytest.approx(target_shares, abs=0.01)


def test_source_targets_take_precedence_on_conflict(spark, caplog):
    strata = table(spark, [("x", "aa", "t", 100), ("y", "bb", "t", 100)], STRATA_SCHEMA)
    rates = rake_sampling_rates(strata, Mixture({"x": 1, "y": 1}, {"aa": 9, "bb": 1}))
    assert_rows_equal(rates.select("source", "rate"), [("x", 0.5), ("y", 0.5)])
    assert "targets conflict" in caplog.text


def test_caps_upsampling_of_small_sources_and_skips_empty_sources(spark):
    tiny_row = (None, "a", None, "tiny")
    rows = [(1, "a b " * 500, None, "big"), tiny_row, tiny_row, (3, None, None, "none")]
    plan = build_mixing_plan(table(spark, rows, DOCUMENTS_SCHEMA), Mixture(sources=0.0))
    actual = sorted(to_tuples(plan.select("source", "n_tokens", "rate", "copies")))
    assert actual[0][:3] == ("big", 1000, pytest.approx((1002 / 2 - 2 * 4) / 1000))
    assert actual[1:] == [("none", 0, 0, 0), ("tiny", 1, 4, 4), ("tiny", 1, 4, 4)]


@pytest.mark.parametrize("driver_cells", [100_000, 18], ids=["single sources", "pools"])
def test_redistributes_shortfall_from_capped_strata(
    spark, caplog, monkeypatch, driver_cells
):
    monkeypatch.setattr(mixing, "MAX_DRIVER_CELLS", driver_cells)
    rng = np.random.default_rng(2)
    tokens = rng.integers(1, 30, (8, 3, 2)) ** 2
    rates = np.minimum(
        np.einsum("i,j,k", rng.uniform(0.2, 2, 8), [0.3, 1, 4], [0.5, 1.5]), 4
    )
    sampled_tokens = tokens * rates
    targets = (
        {
            str(value): total
            for value, total in enumerate(sampled_tokens.sum(axes).tolist())
        }
        for axes in ((1, 2), (0, 2), (0, 1))
    )
    strata = table(
        spark,
        [(*map(str, cell), int(n)) for cell, n in np.ndenumerate(tokens)],
        STRATA_SCHEMA,
    )
    assert_rows_equal(
        rake_sampling_rates(
            strata, Mixture(*targets, token_share=sampled_tokens.sum() / tokens.sum())
        ),
        [(*map(str, cell), rate) for cell, rate in np.ndenumerate(rates)],
        tolerance=1e-4,
    )
    assert (rates == 4).any() and "conflict" not in caplog.text


@pytest.mark.parametrize("level", ["source", "lang", "topic"])
def test_logs_undersized_categories_and_reallocates_their_budget(spark, caplog, level):
    token_counts = {"a": 1, "b": 60, "c": 939, "d": 1000}
    dimensions = ("source", "lang", "topic")
    rows = [
        (*(value if name == level else "" for name in dimensions), n)
        for value, n in token_counts.items()
    ]
    rates = rake_sampling_rates(
        table(spark, rows, STRATA_SCHEMA), Mixture(0.0, 0.0, 0.0)
    ).select(level, "rate")
    assert_rows_equal(
        rates, [("a", 4), ("b", 4), ("c", 378 / 939), ("d", 0.378)], tolerance=1e-6
    )
    assert f"{level} 'a' gets 4.0 of 250.0 tokens" in caplog.text
    assert f"{level} 'b' gets 240.0 of 250.0 tokens" in caplog.text
    assert f"2 values of {level} get 256.0 tokens more" in caplog.text

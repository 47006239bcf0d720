"""End-to-end pipeline tests and edge cases that every operator must handle."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airloom.llm import queries
from airloom.sources.tables import table_path
from airloom.storage import materialize
from tests.comparison import to_tuples
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    replace_random_words,
    prose,
    table,
    write_corpus,
)

BENCHMARK_ITEM = prose("item", 40)
CLEAN_DOCS = [(n, prose(n, 80 + n), "aa", f"source {n % 3}") for n in range(60)]
# Synthetic junk: generated like the clean text, but with pipe characters between words.
LOW_QUALITY_DOCS = [
    (100 + n, prose(-n, 80 + n).replace(" ", " | "), "aa", "source 0")
    for n in range(20)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1], None, None),
    (201, replace_random_words(CLEAN_DOCS[59][1], 0, 1), "aa", "source 1"),
    (
        202,
        f"{prose('before', 40)} {BENCHMARK_ITEM} {prose('after', 40)}",
        "aa",
        "source 2",
    ),
    (203, None, None, None),
    (204, "", "aa", "source 0"),
    (205, prose("long", 200_000), "aa", None),
    (None, prose("nameless", 96), None, "source 1"),
    CLEAN_DOCS[1],
]
TABLES = {
    "documents": CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
    "pages": [
        (1, None, None),
        (None, "http://a.example", "<p>x"),
        *[(2, "", "<p>x")] * 2,
    ],
    "labels": [
        (doc_id, int(doc_id < 100), 0)
        for doc_id, *_ in CLEAN_DOCS[::2] + LOW_QUALITY_DOCS[::2]
    ],
    "benchmark": [(1, BENCHMARK_ITEM), (2, None)],
}
INTERNAL_COLUMN_NAMES = """
    hash content document is_suspect kept score spans host path rate copies draw topic n_tokens
    bucket start end node parent label terms payload digest page classes slots given_id item_id
    quality toxic
""".split()
QUERIES = {
    queries.personal_data: "documents",
    queries.language_id: "documents",
    queries.quality_scores: "documents",
    queries.source_mixing: "documents",
    queries.suffix_dedup: "documents",
    queries.html_extraction: "pages",
    queries.near_dedup: "documents",
    queries.warc_round_trip: "pages",
    queries.decontamination: "documents",
    queries.exact_dedup: "documents",
}


@pytest.fixture(scope="module")
def cluttered_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables with extra columns that collide with internal column names."""
    data_dir = str(tmp_path_factory.mktemp("cluttered"))
    for name, rows in TABLES.items():
        base_df = table(spark, rows, TABLE_SCHEMAS[name])
        extra_columns = (
            F.lit(n).alias(n)
            for n in (*INTERNAL_COLUMN_NAMES, "a.b c")
            if n not in base_df.columns
        )
        base_df.select("*", *extra_columns).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def nothing_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row_and_handles_empty_input(
    spark, cluttered_dir, nothing_dir, query
):
    result = query(spark, cluttered_dir)
    empty_result = query(spark, nothing_dir)
    expected_ids = [row[0] for row in TABLES[QUERIES[query]]]
    assert sorted((row[0] for row in to_tuples(result)), key=str) == sorted(
        expected_ids, key=str
    )
    assert not to_tuples(empty_result) and empty_result.dtypes == result.dtypes


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, cluttered_dir):
    docs = queries.load(spark, cluttered_dir, "documents")
    dropped_ids, input_rows = {}, to_tuples(docs)
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, cluttered_dir), name)
        output_rows = to_tuples(output_df)
        assert output_df.dtypes == docs.dtypes and set(output_rows) <= set(input_rows)
        dropped_ids[name] = {
            row[0]
            for row in input_rows
            if output_rows.count(row) < input_rows.count(row)
        }
        docs, input_rows = output_df, output_rows
    assert input_rows and dropped_ids.pop("mixing") is not None
    assert dropped_ids == {
        "quality": {203, 204, *range(100, 120)},
        "exact_dedup": {0, 1},
        "near_dedup": {201},
        "decontamination": {202},
    }


def test_pipeline_handles_empty_corpus(spark, nothing_dir, tmp_path):
    mixed_df = corpus_pipeline.publish(spark, nothing_dir, str(tmp_path / "mix"))
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
    ]

"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.tables import create_small_dataframe, table_path
from tests.comparison import to_tuples, run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
}

SYLLABLES = {
    "aa": "ka lo mi tu ne ra so vi da pe".split(),
    "bb": "sch ung ber eit ach pfö zü ter ich ler".split(),
    "cc": "ка ло ми ту не ра со ви да пе".split(),
}


def generate_words(seed: object, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed: object, count: int = 60, lang: str = "aa") -> str:
    """Generate ``count`` words in a synthetic language, in sentences of up to eight words."""
    words = generate_words(seed, count, lang)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(5)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write all four tables, empty where no rows are given, and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, tables.get(name, ()), schema).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    return to_tuples(run_sql(sql, data_dir))

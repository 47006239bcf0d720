"""Build a training mix from raw documents: filter, deduplicate, decontaminate and rebalance.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the labels and
benchmark tables, and returns the retained documents with all their columns. The first stage drops
null and empty texts, and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs.command import main
from airloom.llm.decontamination import drop_contaminated, split_items
from airloom.llm.exact_dedup import drop_exact_duplicates
from airloom.llm.mixing import mix_documents
from airloom.llm.near_dedup import drop_near_duplicates
from airloom.llm.quality import drop_low_quality
from airloom.llm.quality_model import train_quality_model
from airloom.llm.queries import load
from airloom.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels flags as low quality or toxic."""
    return drop_low_quality(
        docs, train_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, split_items(load(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return mix_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output as the next one's input."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def publish(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Run the pipeline on the TABLES directory and write the mix to a new OUTPUT directory."""
    run(spark, tables).write.parquet(output)
    return spark.read.parquet(output)


if __name__ == "__main__":
    main(publish)

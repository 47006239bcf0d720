"""Corpus operators as named queries ``(spark, data_dir) -> DataFrame`` over a directory of tables.

Queries expressible in plain SQL are followed by a ``*_SQL`` constant. This is a DuckDB reference
implementation, written for clarity rather than scale, that the tests compare the query against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm import warc
from airloom.llm.decontamination import build_contamination_report, split_items
from airloom.llm.exact_dedup import find_exact_duplicates
from airloom.llm.html_extraction import extract_articles
from airloom.llm.language import identify_languages, train_language_model
from airloom.llm.mixing import build_mixing_plan
from airloom.llm.near_dedup import find_near_duplicates
from airloom.llm.pii import find_personal_data
from airloom.llm.pii_candidates import BASE_KINDS
from airloom.llm.quality import score_quality
from airloom.llm.quality_model import train_quality_model
from airloom.llm.suffix_dedup import remove_duplicate_substrings
from airloom.sources.tables import table_path
from airloom.storage import materialize, create_scratch_dir

_ID_COLUMN_BY_TABLE = {"documents": "doc_id", "pages": "page_id"}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, pages, labels or benchmark table without enforcing a schema.

    Text is expensive to process, so text tables with fewer partitions than cores are repartitioned.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    key = _ID_COLUMN_BY_TABLE.get(name)
    return (
        df.repartition(parallelism, key)
        if key and df.rdd.getNumPartitions() < parallelism
        else df
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column, label: str = "kind") -> Column:
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s[label], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the base spans."""
    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_listed(_filter_spans_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _listed(F.col("spans"), "lang").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being neither junk nor toxic from its text and source."""
    docs = load(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, load(spark, data_dir, "labels"))
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and draw for a rebalanced mix with half the tokens."""
    return build_mixing_plan(load(spark, data_dir, "documents"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when only the first copy of each 100-byte substring is kept."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    articles = extract_articles(load(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(load(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(total - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    payload_size = F.length("payload").cast("long")
    records = (
        warc.read_records(spark, archive_dir)
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    records = materialize(records, "records")
    return warc.resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    items = split_items(load(spark, data_dir, "benchmark"))
    report = build_contamination_report(load(spark, data_dir, "documents"), items)
    return report.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest doc_id in each group as kept."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

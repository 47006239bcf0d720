"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_column(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def id_column(column: str = "doc_id") -> Column:
    return F.col(column).cast("long").alias(column)


def label_column(column: Column | str, name: str) -> Column:
    """Cast a grouping column to a string aliased as ``name``. Nulls become empty strings."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(value.cast("string"), F.lit("")).alias(name)


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if there is no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def url_section(url: Column) -> Column:
    """Extract the first directory in a URL's path, or an empty string if there is none."""
    return F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^/?#]*)/", 1)


def _row_key() -> Column:
    return F.coalesce(id_column(), F.xxhash64(text_column()))


def fill_missing_ids(docs: DataFrame) -> DataFrame:
    """Fill null ``doc_id`` values with a hash of the text, as ``exclude_documents`` expects."""
    return docs.withColumn("doc_id", _row_key())


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ID is not in ``excluded_ids``, preserving all columns.

    Pass a materialised table so that the planner knows whether it is small enough to broadcast.
    """
    keyed_docs = docs.select(
        _row_key().alias("doc_id"), F.struct("*").alias("document")
    )
    return keyed_docs.join(excluded_ids.select("doc_id"), "doc_id", "anti").select(
        "document.*"
    )

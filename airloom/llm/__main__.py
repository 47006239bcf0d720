"""Run a corpus operator with ``python -m airloom.llm --name QUERY --tables FOLDER``."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs.command import main
from airloom.jobs.query import discover_queries
from airloom.llm import queries
from airloom.sinks.files import overwrite_and_read_back


def run(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Return the result of the corpus query NAME. If OUTPUT is set, also write it to OUTPUT/NAME.

    TABLES is a directory containing the query's input tables: documents.parquet or pages.parquet
    and, for some queries, labels.parquet or benchmark.parquet.
    """
    queries_by_name = discover_queries(queries)
    if name not in queries_by_name:
        raise ValueError(
            f"There is no query {name}; choose from {', '.join(queries_by_name)}"
        )
    result = queries_by_name[name](spark, tables)
    return overwrite_and_read_back(result, f"{output}/{name}") if output else result


if __name__ == "__main__":
    main(run, program="airloom.llm")

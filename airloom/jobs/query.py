"""Run a named query against a directory of tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from airloom import plans
from airloom.jobs.command import FileFormat, main
from airloom.sinks.files import overwrite_and_read_back

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the modules' public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__annotations__ == _QUERY_SIGNATURE and not name.startswith("_")
    }


def named_queries() -> dict[str, Query]:
    """Return all queries in ``airloom.plans``, keyed by name."""
    names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return discover_queries(*map(importlib.import_module, names))


def run(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Run the query NAME and return its result. If OUTPUT is set, also write it to OUTPUT/NAME.

    TABLES is a directory containing readings.parquet and any other tables the query reads.
    """
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, tables)
    return (
        overwrite_and_read_back(result, f"{output}/{name}", file_format)
        if output
        else result
    )


if __name__ == "__main__":
    main(run)

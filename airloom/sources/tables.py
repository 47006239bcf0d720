"""Table readers that always use an explicit schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from airloom import schemas
from airloom.storage import FileSystemClient

# These options round-trip the output of ``sinks.files``. A null sentinel that never occurs in the
# data distinguishes a quoted empty region from a null one.
_READ_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\0null\0",
        "timeZone": "UTC",
    },
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file or directory. In a stream's output directory, only committed files are read."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS.get(file_format, {}))
    return reader.format(file_format).load(path)


def read_large_table(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read a stage's input like ``read_table``, keeping files splittable where possible.

    Spark cannot split multiline CSV, so ``multiLine`` is enabled only if a line has unbalanced
    quotes. Scanning the raw lines for this is much cheaper than parsing them.
    """
    if file_format != "csv":
        return read_table(spark, path, schema, file_format)
    quoted_df = spark.read.text(path, lineSep="\n").where(F.col("value").contains('"'))
    is_multiline = not quoted_df.where(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    ).isEmpty()
    return spark.read.options(**_READ_OPTIONS["csv"]).csv(
        path, schema, multiLine=is_multiline
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the trimmed column names from the CSV header."""
    return [
        name.strip() for name in spark.read.csv(path, header=True, escape='"').columns
    ]


def read_csv_by_name(
    spark: SparkSession, path: str, schema: str, **options: str | None
) -> DataFrame:
    """Read the columns of ``schema`` by header name, raising ValueError if any are missing.

    ``options`` override the library's CSV read options; None selects Spark's default.
    """
    expected = StructType.fromDDL(schema)
    header = read_csv_header(spark, path)
    if missing := [name for name in expected.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    fields = [
        expected[n] if n in expected.names else StructField(n, StringType())
        for n in header
    ]
    read_options = {
        key: value for key, value in (_READ_OPTIONS["csv"] | options).items() if value
    }
    return (
        spark.read.options(**read_options)
        .csv(path, StructType(fields))
        .select(*expected.names)
    )


def read_features(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read all stored feature files, or raise FileNotFoundError if there are none."""
    if not any(FileSystemClient(spark, path).find(path, "[!_.]*")):
        raise FileNotFoundError(
            f"No feature files in {path}; run feature engineering first"
        )
    return read_large_table(spark, path, schemas.FEATURES_SCHEMA, file_format)


def read_file_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with one whole file per row, keyed by the first column.

    These tables are small but expensive to process, and having few row groups limits parallelism.
    The table is repartitioned across all cores unless it already has enough partitions.
    """
    files_df = read_table(spark, path, schema)
    parallelism = spark.sparkContext.defaultParallelism
    has_enough_partitions = files_df.rdd.getNumPartitions() > 2 * parallelism
    return (
        files_df
        if has_enough_partitions
        else files_df.repartition(parallelism, files_df.columns[0])
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its schema from ``schemas.TABLE_SCHEMAS``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, for reading it back after a write."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

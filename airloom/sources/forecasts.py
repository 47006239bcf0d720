"""Read CSV or Parquet predictions written by a pipeline stage or an external model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.schemas import READING_KEY_COLUMNS
from airloom.sources.tables import read_csv_header, read_csv_by_name, read_table
from airloom.storage import FileSystemClient

_PREDICTION_COLUMNS = ("prediction", "pm2_5_pred")


def _is_csv(spark: SparkSession, path: str) -> bool:
    return path.endswith(".csv") or any(
        FileSystemClient(spark, path).find(path, "[!_.]*.csv*")
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, or CSV files with a header, normalized to ``schemas.FORECASTS_SCHEMA``.

    Requires ts, region, and either prediction or pm2_5_pred. A missing run_id column defaults to 1.
    """
    is_csv = _is_csv(spark, path)
    columns = (
        read_csv_header(spark, path) if is_csv else spark.read.parquet(path).columns
    )
    prediction_col = next(
        (name for name in _PREDICTION_COLUMNS if name in columns), None
    )
    if prediction_col is None or not set(READING_KEY_COLUMNS) <= set(columns):
        raise ValueError(
            f"{path} needs ts, region and a prediction column ({' or '.join(_PREDICTION_COLUMNS)}),"
            f" but has {', '.join(columns)}"
        )
    run_id_ddl = ", run_id bigint" if "run_id" in columns else ""
    schema = f"ts timestamp, region string, {prediction_col} double{run_id_ddl}"
    df = (read_csv_by_name if is_csv else read_table)(spark, path, schema)
    run_id = F.col("run_id") if run_id_ddl else F.lit(1).cast("long")
    return df.select(
        run_id.alias("run_id"),
        *READING_KEY_COLUMNS,
        F.col(prediction_col).alias("prediction"),
    )

"""The feed: text lines of the form ``timestamp,region,metric,value``, stored or streaming."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.parsing import (
    is_blank,
    null_if_empty,
    parse_instant,
    parse_number,
    expand_fields_once,
)
from airloom.schemas import METRIC_TO_COLUMN, PM25_METRIC

# By default, Spark skips files over a week older than the latest, which can drop late-arriving files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}

_FIELD_COUNT = 4


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream a ``line`` column from a directory of text files or from ``tcp://host:port``.

    A socket is not replayable, so only the file source provides exactly-once semantics.
    """
    source_url = urlsplit(source)
    if source_url.scheme == "tcp":
        socket_reader = spark.readStream.format("socket").options(
            host=source_url.hostname, port=source_url.port
        )
        return socket_reader.load().toDF("line")
    reader = spark.readStream.schema("line string").options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.text(source)


def _fields(line: Column) -> Column:
    return F.split(line, ",", _FIELD_COUNT + 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts``, ``region``, ``metric`` and ``value`` columns parsed from ``line``.

    Quoting is not supported, and extra fields are ignored. Timestamp and value may have surrounding
    whitespace; region and metric are not trimmed. A missing, empty or unparsable field becomes null
    without affecting the others.
    """
    ts, region, metric, value = (
        F.get("_fields", index) for index in range(_FIELD_COUNT)
    )
    parsed_fields = expand_fields_once(
        ts=parse_instant(ts),
        region=null_if_empty(region),
        metric=null_if_empty(metric),
        value=parse_number(value),
    )
    return lines.withColumn("_fields", _fields(F.col("line"))).select(
        *lines.columns, parsed_fields
    )


def extract_pm25_readings(lines: DataFrame) -> DataFrame:
    """Return ``ts``, ``region`` and ``pm2_5`` for PM2.5 lines with a valid timestamp and value."""
    valid_lines = (
        parse_lines(lines)
        .filter(F.col("metric") == PM25_METRIC)
        .dropna(subset=["ts", "value"])
    )
    return valid_lines.select("ts", "region", F.col("value").alias("pm2_5"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add its first validation error as ``reason`` (null if valid)."""
    line = F.col("line")
    reason = (
        F.when(is_blank(line), "blank")
        .when(F.size(_fields(line)) < _FIELD_COUNT, "too_few_fields")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("region").isNull(), "no_region")
        .when(
            ~F.col("metric").isin(*METRIC_TO_COLUMN).eqNullSafe(True), "unknown_metric"
        )
        .when(F.col("value").isNull(), "bad_value")
    )
    return parse_lines(lines).withColumn("reason", reason)

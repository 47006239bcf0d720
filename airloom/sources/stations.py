"""Station exports: semicolon-separated files with decimal commas, each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.functions.measures import measurement_or_null
from airloom.functions.parsing import (
    parse_comma_number,
    parse_station_timestamp,
    expand_fields_once,
    trimmed,
)
from airloom.schemas import MEASURE_COLUMNS, READING_KEY_COLUMNS
from airloom.storage import materialize

# Maps each field to its export header name. The CO column is used as a proxy for PM2.5.
EXPORT_COLUMNS = {
    "date": "Date",
    "time": "Time",
    "pm2_5": "CO(GT)",
    "temperature": "T",
    "humidity": "RH",
}

STATUSES = ("kept", "bad_header", "bad_region", "bad_time", "missing_measure")


def read_export_files(spark: SparkSession, path: str, region: str) -> DataFrame:
    """Read one region's export files as ``schemas.STATION_LINES_SCHEMA``.

    Large files are split into blocks across tasks, so line numbers are derived from per-block line
    counts. The blocks are materialized first because another scan could split files differently.
    """
    raw_df = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    lines_df = materialize(raw_df, "export-blocks")
    cumulative_window = Window.partitionBy("file_id").orderBy("block")
    first_line_no = F.sum("size").over(cumulative_window) - F.col("size") + 1
    offsets_df = (
        lines_df.groupBy("file_id", "block")
        .agg(F.count("*").alias("size"), F.min("position").alias("first_position"))
        .select(
            "file_id", "block", (first_line_no - F.col("first_position")).alias("shift")
        )
    )
    return lines_df.join(
        materialize(offsets_df, "line-numbers"), ["file_id", "block"], "left"
    ).select(
        "file_id",
        (F.col("position") + F.col("shift")).cast("int").alias("line_no"),
        F.lit(region).alias("region"),
        "line",
    )


def _resolve_column_positions(
    station_lines: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Return column positions as a ``layout`` struct for each file with all required columns."""
    header_names = F.transform(F.split("line", ";"), trimmed)
    positions = (
        F.array_position("names", name).cast("int").alias(field)
        for field, name in columns.items()
    )
    return (
        station_lines.filter(F.col("line_no") == 1)
        .select("file_id", header_names.alias("names"))
        .select("file_id", expand_fields_once(layout=F.struct(*positions)))
        .filter(F.least(*(f"layout.{field}" for field in columns)) > 0)
    )


def typed_rows(
    station_lines: DataFrame, columns: dict[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Parse data lines into typed columns. ``status`` is ``kept`` or the first rejection reason.

    A region must be valid in a sensor line: non-empty, with no comma or line break. File layouts
    are materialized first so the planner can use their actual size to decide whether the join
    needs to shuffle the lines.
    """

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", f"layout.{name}")

    parsed_fields = expand_fields_once(
        ts=parse_station_timestamp(get_field("date"), get_field("time")),
        **{
            measure: parse_comma_number(get_field(measure))
            for measure in MEASURE_COLUMNS
        },
    )
    status = (
        F.when(F.col("layout").isNull(), "bad_header")
        .when(~F.col("region").rlike(r"^[^,\r\n]+\z"), "bad_region")
        .when(F.col("ts").isNull(), "bad_time")
        .when(sum(map(F.col, MEASURE_COLUMNS)).isNull(), "missing_measure")
        .otherwise("kept")
    )
    return (
        station_lines.filter(F.col("line_no") != 1)
        .join(
            materialize(_resolve_column_positions(station_lines, columns), "layouts"),
            "file_id",
            "left",
        )
        .withColumn("fields", F.split("line", ";"))
        .select("file_id", "line_no", "region", "layout", parsed_fields)
        .withColumns(
            {
                measure: measurement_or_null(F.col(measure))
                for measure in MEASURE_COLUMNS
            }
        )
        .select(
            "file_id",
            "line_no",
            *READING_KEY_COLUMNS,
            *MEASURE_COLUMNS,
            status.alias("status"),
        )
    )


def parse_valid_readings(
    station_lines: DataFrame, columns: dict[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return wide-format readings for all valid lines, including duplicates."""
    valid_df = typed_rows(station_lines, columns).filter(F.col("status") == "kept")
    return valid_df.select(*READING_KEY_COLUMNS, *MEASURE_COLUMNS)


def rejected_files(
    station_lines: DataFrame, columns: dict[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return files missing a header or a required column, along with their header, if any."""
    header = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    files_df = station_lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), header.alias("header")
    )
    return files_df.join(
        _resolve_column_positions(station_lines, columns), "file_id", "left_anti"
    )


def build_file_report(
    station_lines: DataFrame, columns: dict[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Report each file's data line counts by status and the time range of its valid lines."""
    status = F.col("status")
    valid_ts = F.when(status == "kept", F.col("ts"))
    headers_df = station_lines.filter(F.col("line_no") == 1).select("file_id")
    return (
        typed_rows(station_lines, columns)
        .unionByName(headers_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *(F.count_if(status == name).alias(f"{name}_count") for name in STATUSES),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )

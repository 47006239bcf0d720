"""Split the stored feed into valid and invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import schemas
from airloom.jobs.command import main
from airloom.sinks.files import write_tables
from airloom.sources.feed import validate_lines
from airloom.sources.tables import read_table

QUARANTINE_SCHEMA = "line_id bigint, file_no bigint, line string, reason string"


def run(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Write invalid lines to OUTPUT/quarantine and parsed valid lines to OUTPUT/accepted.

    LINES is a Parquet table of sensor lines. Returns the quarantined lines with rejection reasons.
    """
    validated_df = validate_lines(read_table(spark, lines, schemas.SENSOR_LINES_SCHEMA))
    is_valid = F.col("reason").isNull()
    tables = {
        "quarantine": validated_df.filter(~is_valid).select(
            "line_id", "file_no", "line", "reason"
        ),
        "accepted": validated_df.filter(is_valid).select(
            "line_id", "ts", "region", "metric", "value"
        ),
    }
    write_tables(tables, output, "parquet")
    return read_table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)


if __name__ == "__main__":
    main(run)

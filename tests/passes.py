"""Test helper for counting how many times Spark scans a table."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read

"""Train/test split utilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.storage import materialize

SEED = 1234
TEST_FRACTION = 0.2


def split_by_key(
    readings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag based on a hash of timestamp and region.

    A key's assignment is deterministic, regardless of the cluster, storage layout or added rows.
    """
    uniform = F.xxhash64(F.lit(seed), "ts", "region") / 2.0**64 + 0.5
    return readings.withColumn("is_test", uniform < test_fraction)


def split_by_row(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``is_test`` flag per row, preserving the test fraction despite duplicates.

    The result is materialized so that task retries cannot move test rows into the training set.
    """
    return materialize(df.withColumn("is_test", F.rand(seed) < test_fraction), "split")

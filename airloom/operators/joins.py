"""Null-safe joins, needed because a null region is treated as a region of its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    bucket_cols: Sequence[str] = (),
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, taking the key columns from ``left`` only.

    Spark broadcasts a side only if it is small enough. Otherwise both sides get a shuffle dedicated
    to this join, which is the plan shape AQE requires to split skewed partitions.
    No shuffle is needed if both sides are co-bucketed on ``bucket_cols``, which must be non-null.
    """
    right_aliases = {key: f"_right_{key}" for key in (*join_keys, *bucket_cols)}
    condition = [F.col(key).eqNullSafe(F.col(right_aliases[key])) for key in join_keys]
    condition += [F.col(key) == F.col(right_aliases[key]) for key in bucket_cols]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )

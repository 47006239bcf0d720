"""Exact ordered window functions over series that are too large for one task.

``Window.partitionBy("region")`` sends a whole region to one task, and an unpartitioned window
does the same for the whole table. This module range-partitions rows into slices of roughly equal
size, regardless of series boundaries. Each slice is one task, in which windows run per series.
Dependencies across slices are handled in two ways:

* Adjacent rows (lag, lead, row frames): slices overlap. Boundaries come from a sample of actual
  keys, so going back 23 sampled keys is guaranteed to cover at least 23 rows.
* Cumulative aggregates (running sums, ranks): a series that spans slices is summed per slice.
  There are at most two such partial sums per slice, so they can be broadcast.

Sampling only affects partitioning. Every row is processed, and the results match those of an
unsliced window.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airloom.operators.joins import join_null_safe
from airloom.storage import materialize

SLICE = "_slice"
IS_OWN = "_is_own"
_OWNER_SLICE = "_home"
_COPY = "_copy"

# Target slice size. There is one slice per core, or more if needed to stay within this size.
ROWS_PER_SLICE_SETTING = "spark.airloom.rowsPerSlice"
ROWS_PER_SLICE = 4_000_000
# Larger samples are streamed through the driver, which retains only the slice boundaries.
SAMPLE_KEYS_AT_ONCE = 200_000
_SAMPLE_KEYS_PER_SLICE = (32, 400)
# Minimum ratio of slice length to overlap length.
_OVERLAP_FACTOR = 4
# A slice is skewed if duplicate keys inflate its size by more than this factor.
_SKEW_FACTOR = 2

# Encode timestamp and date keys as integers, which round-trip losslessly through Python and JSON.
_NUMERIC_CONVERTERS = {"timestamp": F.unix_micros, "date": F.unix_date}


class _SliceBoundary(NamedTuple):
    """A slice's first key and the key range in which it overlaps the previous slice.

    ``lowest`` never belongs to an earlier series. ``highest`` is None if there is no upper bound.
    """

    start: tuple
    lowest: tuple
    highest: tuple | None


class Slices:
    """A range partitioning of ``df`` by the ``series`` columns, then ``order_cols``.

    All columns sort ascending, nulls first. ``before`` and ``after`` are the numbers of preceding
    and following rows that each row needs. The boundaries apply to any DataFrame with the same
    keys as ``df``. ``max_rows`` caps the session's target slice size, which is approximate.
    Passing ``row_count`` avoids a count; it is only used to size the slices and the sample.

    Rows with the same key are never split across slices. If ``is_crowded`` indicates skew,
    aggregate the duplicates or add a unique tiebreaker before repartitioning.
    """

    def __init__(
        self,
        df: DataFrame,
        series: Sequence[str],
        order_cols: Sequence[str],
        before: int = 0,
        after: int = 0,
        max_rows: float = math.inf,
        row_count: int | None = None,
    ):
        self._series = list(series)
        self._order = list(order_cols)
        self._before, self._after = before, after
        dtypes = dict(df.dtypes)
        self._key_parts = {
            name: _NUMERIC_CONVERTERS.get(dtypes[name], F.col)(name).alias(name)
            for name in (*series, *order_cols)
        }
        self._key = F.struct(*self._key_parts.values())
        keys_df = df.select(*self._key_parts.values())
        self._key_type = keys_df.schema

        spark = df.sparkSession
        if row_count is None:
            row_count = df.count()
        rows_per_slice = min(
            int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE))), max_rows
        )
        target_slices = max(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_slice)
        )
        min_keys, max_keys = _SAMPLE_KEYS_PER_SLICE
        keys_per_slice = min(
            max(min_keys, SAMPLE_KEYS_AT_ONCE // target_slices), max_keys
        )
        min_stride = _OVERLAP_FACTOR * max(before, after, 1)
        stride = max(
            min_stride, min(keys_per_slice, math.ceil(row_count / target_slices))
        )

        self._cuts: list[_SliceBoundary] = []
        self.is_crowded, prev_keys = False, ()
        for batch in batched(
            _sample_sorted_keys(keys_df, row_count, target_slices * stride), stride
        ):
            batch_keys, key_counts = zip(*batch)
            self.is_crowded |= sum(key_counts) > _SKEW_FACTOR * stride
            if prev_keys:
                self._cuts.append(self._cut_between(prev_keys, batch_keys))
            prev_keys = batch_keys
        self._starts = [boundary.start for boundary in self._cuts]

    @property
    def count(self) -> int:
        return len(self._cuts) + 1

    @property
    def partition(self) -> WindowSpec:
        """An unordered window partitioned by slice and series."""
        return Window.partitionBy(SLICE, *self._series)

    @property
    def window(self) -> WindowSpec:
        return self.partition.orderBy(*self._order)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID as SLICE, without shuffling."""
        return self._assign(df, F.array(_OWNER_SLICE)).drop(_OWNER_SLICE)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID as SLICE and repartition by it."""
        return self._send(self.locate(df))

    def overlap(self, df: DataFrame) -> DataFrame:
        """Repartition by slice, replicating boundary rows to adjacent slices with IS_OWN false."""
        owner_slice = first_slice = last_slice = F.col(_OWNER_SLICE)
        if self._before:
            lower_bounds = self._literal([boundary.lowest for boundary in self._cuts])
            last_slice = F.when(
                self._key >= F.get(lower_bounds, owner_slice), owner_slice + 1
            ).otherwise(owner_slice)
        if self._after:
            upper_bounds = self._literal([boundary.highest for boundary in self._cuts])
            is_past_overlap = F.coalesce(
                self._key > F.get(upper_bounds, owner_slice - 1), owner_slice == 0
            )
            first_slice = F.when(is_past_overlap, owner_slice).otherwise(
                owner_slice - 1
            )
        replicated_df = self._assign(df, F.sequence(first_slice, last_slice))
        return self._send(
            replicated_df.withColumn(IS_OWN, F.col(SLICE) == owner_slice).drop(
                _OWNER_SLICE
            )
        )

    def with_outside_sums(
        self,
        df: DataFrame,
        source: DataFrame,
        group_cols: Sequence[str],
        earlier: Mapping[str, Column],
        later: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add sums over the ``source`` rows of the same group in earlier and in later slices.

        ``df`` must already be partitioned by slice, and ``group_cols`` must be a prefix of the key.
        """
        sum_exprs = {**earlier, **(later or {})}
        slice_totals_df = (
            self.locate(source)
            .filter(self._touches_cut(group_cols))
            .groupBy(SLICE, *group_cols)
            .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        )
        preceding_window = Window.partitionBy(*group_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = preceding_window.orderBy(SLICE)
        desc_window = preceding_window.orderBy(F.desc(SLICE))
        outside_sums_df = slice_totals_df.withColumns(
            {
                name: F.sum(name).over(asc_window if name in earlier else desc_window)
                for name in sum_exprs
            }
        )
        # Safe to broadcast: there are at most two rows per slice, one for each boundary.
        joined_df = join_null_safe(
            df, F.broadcast(outside_sums_df), [SLICE, *group_cols], "left"
        )
        return joined_df.withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in sum_exprs}
        )

    def _send(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, F.col(SLICE))

    def _assign(self, df: DataFrame, slice_ids: Column) -> DataFrame:
        """Find each row's owner slice by binary search in generated code, then explode ``slice_ids``.

        Each search step embeds only the boundaries it can compare against, so a task receives
        every boundary once. SLICE must come from a generator: Spark would push a filter on a plain
        column down through the steps, doubling the expression size at each one.
        """
        owner_slice = F.col(_OWNER_SLICE)
        assigned_df = df.withColumn(_OWNER_SLICE, F.lit(0))
        for level in reversed(range(len(self._starts).bit_length())):
            midpoints = self._literal(self._starts[2**level - 1 :: 2 ** (level + 1)])
            is_upper_half = (F.get(midpoints, owner_slice) <= self._key).eqNullSafe(
                True
            )
            assigned_df = assigned_df.withColumn(
                _OWNER_SLICE, 2 * owner_slice + is_upper_half.cast("int")
            )
        return assigned_df.withColumn(SLICE, F.explode(slice_ids))

    def _touches_cut(self, group_cols: Sequence[str]) -> Column:
        """Check whether either boundary of a row's slice falls within the row's group."""
        boundary_groups = self._literal([None, *self._starts], width=len(group_cols))
        edge_groups = F.slice(boundary_groups, F.col(SLICE) + 1, 2)
        return F.array_contains(
            edge_groups, F.struct(*(self._key_parts[name] for name in group_cols))
        )

    def _cut_between(
        self, previous: Sequence[tuple], following: Sequence[tuple]
    ) -> _SliceBoundary:
        prefix_len = len(self._series)
        series_key = following[0][:prefix_len]
        lower_bound = previous[-self._before]
        upper_bound = (
            following[self._after - 1] if self._after <= len(following) else None
        )
        return _SliceBoundary(
            following[0],
            lower_bound if lower_bound[:prefix_len] == series_key else series_key,
            upper_bound,
        )

    def _literal(
        self, keys: Sequence[tuple | None], width: int | None = None
    ) -> Column:
        """Build an array literal of ``keys``, optionally truncated to their first ``width`` fields.

        Missing key fields become null, which sorts first.
        """
        key_schema = self._key_type[:width]
        records = [
            None if key is None else dict(zip(key_schema.names, key)) for key in keys
        ]
        return F.from_json(F.lit(json.dumps(records)), ArrayType(key_schema))


def _sample_sorted_keys(
    keys_df: DataFrame, row_count: int, size: int
) -> Iterator[tuple[tuple, int]]:
    """Sample about ``size`` keys and return ``(key, count)`` pairs in Spark's sort order."""
    sample_df = keys_df.sample(fraction=min(1.0, size / max(row_count, 1)), seed=0)
    if size <= SAMPLE_KEYS_AT_ONCE:
        sorted_keys = sample_df.orderBy(*keys_df.columns).limit(2 * size).collect()
    else:
        sorted_keys = (
            materialize(sample_df, "sample").orderBy(*keys_df.columns).toLocalIterator()
        )
    return (
        (key, sum(1 for _ in occurrences))
        for key, occurrences in groupby(map(tuple, sorted_keys))
    )


def with_window_columns(
    df: DataFrame,
    series: Sequence[str],
    order_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding and ``after`` following rows.

    ``build_columns`` receives the ordered window spec for a series. If duplicate keys would skew a
    slice, rows are first given a unique ID and materialized so that duplicates can be split across
    slices. Passing ``row_count`` avoids a count.
    """
    slices = Slices(df, series, order_cols, before, after, row_count=row_count)
    if slices.is_crowded:
        df = materialize(
            df.withColumn(_COPY, F.monotonically_increasing_id()), "copies"
        )
        slices = Slices(
            df, series, [*order_cols, _COPY], before, after, row_count=row_count
        )
    windowed_df = slices.overlap(df).withColumns(dict(build_columns(slices.window)))
    return windowed_df.filter(IS_OWN).drop(SLICE, IS_OWN, _COPY)

"""Iterative three-sigma outlier replacement, repeated until convergence.

An extreme outlier widens the bounds enough to mask smaller ones in a single pass. The table is
not rewritten after each pass. Instead, a column is represented as its original values within one
interval, plus a group of identical imputed values for each earlier pass. A pass therefore needs
only the moments of that interval, which it derives from a value histogram computed once.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.measures import finite_measure_columns
from airloom.operators.cleaning import OUTLIER_SIGMAS
from airloom.schemas import MEASURE_COLUMNS
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize

MAX_PASSES = 50
PASS_REPORT_SCHEMA = (
    "measure string, round_no int, mean double, stddev double, replaced_count bigint"
)

# Recompute a sum of squares if it exceeds the centred sum by this factor, to limit cancellation.
_MAX_CANCELLATION = 1e3


class Moments(NamedTuple):
    """The count, mean and sum of squared deviations of a set of values."""

    count: int
    mean: float
    squares: float = 0.0

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of values."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = delta * delta * self.count * other.count / count
        return Moments(
            count,
            self.mean + delta * other.count / count,
            self.squares + other.squares + correction,
        )


@dataclass
class _PassStats:
    mean: float
    stddev: float | None
    lower: float
    upper: float
    replaced_count: int = 0


@dataclass
class _MeasureState:
    """The state of one measure between passes.

    ``piles`` tracks groups of imputed values: index 0 for missing values, index ``n`` for original
    values replaced in pass ``n``. A whole group is re-imputed if it later falls out of bounds.
    """

    untouched: Moments
    piles: list[Moments]
    passes: list[_PassStats] = field(default_factory=list)

    @property
    def interval(self) -> tuple[float, float]:
        """The range of the original values that no pass has replaced."""
        return max(stats.lower for stats in self.passes), min(
            stats.upper for stats in self.passes
        )

    @property
    def is_settled(self) -> bool:
        return self.passes[-1].replaced_count == 0

    def begin_pass(self) -> None:
        """Compute the bounds for the next pass from the column's current state."""
        combined = self.untouched
        for group in self.piles:
            combined = combined.merge(group)
        stddev = (
            math.sqrt(combined.squares / (combined.count - 1))
            if combined.count > 1
            else None
        )
        margin = OUTLIER_SIGMAS * stddev if stddev else math.inf
        self.passes.append(
            _PassStats(
                combined.mean, stddev, combined.mean - margin, combined.mean + margin
            )
        )

    def end_pass(self, inliers: Moments) -> None:
        """Replace out-of-bounds values, given the moments of the remaining original values."""
        stats = self.passes[-1]
        newly_replaced = stats.replaced_count = self.untouched.count - inliers.count
        for index, group in enumerate(self.piles):
            if not stats.lower <= group.mean <= stats.upper:
                stats.replaced_count += group.count
                self.piles[index] = Moments(group.count, stats.mean)
        self.piles.append(Moments(newly_replaced, stats.mean))
        self.untouched = inliers

    def final_value(self, value: Column) -> Column:
        """Map an original value to its cleaned value after all passes."""
        result = F.when(value.isNull(), self.piles[0].mean)
        for stats, group in zip(self.passes, self.piles[1:]):
            result = result.when(~value.between(stats.lower, stats.upper), group.mean)
        return result.otherwise(value)


class IterativeCleaningResult(NamedTuple):
    """The cleaned readings and a report with one row per measure and pass."""

    readings: DataFrame
    report: DataFrame


def replace_outliers_iteratively(
    readings: DataFrame, max_passes: int = MAX_PASSES
) -> IterativeCleaningResult:
    """Mean-impute each measure, then replace outliers until convergence or ``max_passes``."""
    df = readings.withColumns(finite_measure_columns())
    long_df = df.unpivot([], list(MEASURE_COLUMNS), "measure", "value")
    histogram_df = materialize(
        long_df.groupBy("measure", "value").count(), "value-counts"
    )

    row_count = df.count()
    unbounded_ranges = {
        measure: (-math.inf, math.inf, 0.0) for measure in MEASURE_COLUMNS
    }
    states = {
        measure: _MeasureState(
            moments, [Moments(row_count - moments.count, moments.mean)]
        )
        for measure, moments in _compute_moments_in_ranges(
            histogram_df, unbounded_ranges
        ).items()
        if moments.count
    }
    active_states = states
    for _ in range(max_passes):
        if not active_states:
            break
        ranges = {}
        for measure, state in active_states.items():
            state.begin_pass()
            ranges[measure] = (*state.interval, state.untouched.mean)
        for measure, moments in _compute_moments_in_ranges(
            histogram_df, ranges
        ).items():
            active_states[measure].end_pass(moments)
        active_states = {
            name: state for name, state in active_states.items() if not state.is_settled
        }

    report_rows = [
        (measure, pass_number, stats.mean, stats.stddev, stats.replaced_count)
        for measure, state in states.items()
        for pass_number, stats in enumerate(state.passes, start=1)
    ]
    cleaned_cols = {
        measure: state.final_value(F.col(measure)) for measure, state in states.items()
    }
    return IterativeCleaningResult(
        df.withColumns(cleaned_cols),
        create_small_dataframe(readings.sparkSession, report_rows, PASS_REPORT_SCHEMA),
    )


def _compute_moments_in_ranges(
    histogram_df: DataFrame, ranges: dict[str, tuple[float, float, float]]
) -> dict[str, Moments]:
    """Compute the moments of each measure's values within its range ``(lower, upper, origin)``.

    Sums are computed relative to ``origin``, an estimate of the mean. A poor estimate loses
    precision, in which case the sums are recomputed around the calculated mean.
    """
    map_entries = (
        expr
        for name, bounds in ranges.items()
        for expr in (F.lit(name), F.lit([*bounds]))
    )
    bounds = F.create_map(*map_entries)[F.col("measure")]
    weight = F.col("count")
    offset = F.col("value") - bounds[2]
    sums_df = (
        histogram_df.filter(F.col("value").between(bounds[0], bounds[1]))
        .groupBy("measure")
        .agg(F.sum(weight), F.sum(weight * offset), F.sum(weight * offset * offset))
    )
    moments = dict.fromkeys(ranges, Moments(0, 0.0))
    retry_ranges = {}
    for measure, count, offset_sum, sum_sq in sums_df.collect():
        lower, upper, origin = ranges[measure]
        mean = origin + offset_sum / count
        centred_sum_sq = max(sum_sq - offset_sum * offset_sum / count, 0.0)
        moments[measure] = Moments(count, mean, centred_sum_sq)
        if sum_sq > _MAX_CANCELLATION * centred_sum_sq and mean != origin:
            retry_ranges[measure] = (lower, upper, mean)
    return moments | (
        _compute_moments_in_ranges(histogram_df, retry_ranges) if retry_ranges else {}
    )

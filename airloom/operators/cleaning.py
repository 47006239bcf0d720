"""Mean imputation, three-sigma outlier treatment and z-scores.

Null, NaN and infinite measures are all missing. The statistics of all measures come from one
aggregation per step. Table-wide they are six numbers, which enter the plan as constants.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions import statistics
from airloom.functions.measures import EPSILON, finite_measure_columns
from airloom.operators.joins import join_null_safe
from airloom.schemas import MEASURE_COLUMNS
from airloom.storage import materialize

SIGMAS = 3.0
# A value exactly on a bound stays, even if arithmetic has moved the bound by a last digit.
OUTLIER_SIGMAS = SIGMAS * (1 + 1e-12)

MEASURE_STATISTICS_SCHEMA = (
    "measure string, row_count bigint, missing_count bigint, mean double, filled_stddev double, "
    "lower_bound double, upper_bound double, outlier_count bigint, clean_mean double, "
    "clean_stddev double"
)


@dataclass(frozen=True)
class Spread:
    """The mean and standard deviation of a measure. Either is null where it is undefined."""

    mean: Column
    stddev: Column

    @classmethod
    def fixed(cls, mean: float | None, stddev: float | None) -> "Spread":
        return cls(F.lit(mean).cast("double"), F.lit(stddev).cast("double"))

    @property
    def lower(self) -> Column:
        return self.mean - SIGMAS * self.stddev

    @property
    def upper(self) -> Column:
        return self.mean + SIGMAS * self.stddev

    def is_outlier(self, value: Column) -> Column:
        """False for a missing value, and where the spread is undefined."""
        return (F.abs(value - self.mean) > OUTLIER_SIGMAS * self.stddev).eqNullSafe(
            True
        )

    def fill(self, value: Column) -> Column:
        """The mean in place of missing values."""
        return F.coalesce(value, self.mean)

    def replace(self, value: Column) -> Column:
        """The mean in place of missing values and outliers."""
        return F.when(self.is_outlier(value), self.mean).otherwise(self.fill(value))

    def clip(self, value: Column) -> Column:
        """The mean in place of missing values, and the nearer bound in place of outliers."""
        return F.greatest(self.lower, F.least(self.upper, self.fill(value)))

    def zscore(self, value: Column) -> Column:
        """Null where the measure does not vary."""
        return (value - self.mean) / F.when(self.stddev >= EPSILON, self.stddev)


Spreads = Mapping[str, Spread]
Treatment = Callable[[Spread, Column], Column]
Aggregate = Callable[[Column], Column]


class TableSpreads(dict[str, Spread]):
    """Each measure's spread over a whole table, and the ``row_count`` seen in the same pass."""

    def __init__(self, spreads: Spreads, row_count: int):
        super().__init__(spreads)
        self.row_count = row_count


def _spread_aggregates(stddev: Aggregate, suffix: str) -> list[Column]:
    """One struct of mean and deviation for each measure."""
    return [
        F.struct(
            statistics.mean(F.col(measure)).alias("mean"),
            stddev(F.col(measure)).alias("stddev"),
        ).alias(f"{measure}_{suffix}")
        for measure in MEASURE_COLUMNS
    ]


def _joined_spreads(suffix: str) -> Spreads:
    return {
        measure: Spread(
            F.col(f"{measure}_{suffix}.mean"), F.col(f"{measure}_{suffix}.stddev")
        )
        for measure in MEASURE_COLUMNS
    }


def _compute_table_spreads(rows: DataFrame, stddev: Aggregate) -> TableSpreads:
    row_count, *spreads = rows.agg(
        F.count("*"), *_spread_aggregates(stddev, "spread")
    ).first()
    fixed = {
        measure: Spread.fixed(*spread)
        for measure, spread in zip(MEASURE_COLUMNS, spreads)
    }
    return TableSpreads(fixed, row_count)


def compute_outlier_spreads(rows: DataFrame) -> TableSpreads:
    """The spread of each measure after filling. Missing values must already be null."""
    return _compute_table_spreads(rows, statistics.filled_stddev)


def compute_zscore_spreads(rows: DataFrame) -> TableSpreads:
    """The spread of each measure's non-null values."""
    return _compute_table_spreads(rows, statistics.sample_stddev)


def apply_treatment(
    spreads: Spreads, treatment: Treatment = Spread.replace
) -> dict[str, Column]:
    """Replacements for the measure columns."""
    return {
        measure: treatment(spread, F.col(measure))
        for measure, spread in spreads.items()
    }


def zscore_columns(spreads: Spreads) -> dict[str, Column]:
    """A ``_zscore`` column for each measure."""
    return {
        f"{name}_zscore": score
        for name, score in apply_treatment(spreads, Spread.zscore).items()
    }


def clean(readings: DataFrame, treatment: Treatment = Spread.replace) -> DataFrame:
    """Apply ``Spread.fill``, ``Spread.replace`` or ``Spread.clip`` with table-wide statistics."""
    rows = readings.withColumns(finite_measure_columns())
    return rows.withColumns(apply_treatment(compute_outlier_spreads(rows), treatment))


def replace_outliers(readings: DataFrame) -> DataFrame:
    """Clean the measures, and count in ``replaced_count`` those of a row that were outliers."""
    rows = readings.withColumns(finite_measure_columns())
    spreads = compute_outlier_spreads(rows)
    count = sum(
        spread.is_outlier(F.col(name)).cast("int") for name, spread in spreads.items()
    )
    return rows.withColumns({**apply_treatment(spreads), "replaced_count": count})


def standardise(readings: DataFrame) -> DataFrame:
    """Add the z-scores of the measures as they are; nothing is filled or replaced."""
    rows = readings.withColumns(finite_measure_columns())
    return rows.withColumns(zscore_columns(compute_zscore_spreads(rows)))


def clean_by_region(readings: DataFrame) -> DataFrame:
    """Clean and standardise each region with its own statistics.

    The statistics are aggregated and joined back, since a window would put a whole region in one
    task. They are stored first, so that their true size decides whether they are broadcast.
    """
    rows = readings.withColumns(finite_measure_columns())
    cleaned = apply_treatment(_joined_spreads("filled"))
    scores = zscore_columns(_joined_spreads("clean"))

    filled = rows.groupBy("region").agg(
        *_spread_aggregates(statistics.filled_stddev, "filled")
    )
    spreads = (
        join_null_safe(rows, materialize(filled, "region-bounds"), ["region"], "left")
        .withColumns(cleaned)
        .groupBy(*filled.columns)
        .agg(*_spread_aggregates(statistics.sample_stddev, "clean"))
    )
    return (
        join_null_safe(rows, materialize(spreads, "region-spreads"), ["region"], "left")
        .withColumns(cleaned)
        .withColumns(scores)
        .select(*readings.columns, *scores)
    )


def measure_statistics(readings: DataFrame) -> DataFrame:
    """One row per measure with the numbers behind table-wide cleaning and its z-scores."""
    rows = readings.withColumns(finite_measure_columns())

    def describe(measure: str, spread: Spread) -> Column:
        value = F.col(measure)
        clean_value = F.col(f"clean_{measure}")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            spread.mean.alias("mean"),
            spread.stddev.alias("filled_stddev"),
            spread.lower.alias("lower_bound"),
            spread.upper.alias("upper_bound"),
            F.count_if(spread.is_outlier(value)).alias("outlier_count"),
            statistics.mean(clean_value).alias("clean_mean"),
            statistics.sample_stddev(clean_value).alias("clean_stddev"),
        )

    spreads = compute_outlier_spreads(rows)
    both = rows.withColumns(
        {f"clean_{name}": value for name, value in apply_treatment(spreads).items()}
    )
    described = F.array(
        *(describe(measure, spread) for measure, spread in spreads.items())
    )
    return both.agg(described.alias("measures")).select(F.inline("measures"))

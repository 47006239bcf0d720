"""Column expressions for measurements: missing values, air-quality categories and changes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.schemas import MEASURE_COLUMNS

# Inclusive PM2.5 upper bounds for Good and Moderate, in micrograms per cubic metre.
GOOD_LIMIT = 50.0
MODERATE_LIMIT = 100.0
CATEGORIES = ("Good", "Moderate", "Unhealthy", "Unknown")

# Sentinel value that stations report for a missing measurement.
MISSING_MARKER = -200.0

# Tolerance for floating-point error.
EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, using two comparisons to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def finite_measure_columns() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces non-finite measures with null."""
    return {measure: finite_or_null(F.col(measure)) for measure in MEASURE_COLUMNS}


def measurement_or_null(value: Column) -> Column:
    """Replace non-finite values and the missing-value sentinel with null."""
    return F.when(is_finite(value) & (value != MISSING_MARKER), value)


def is_spike(pm2_5: Column, threshold: float = MODERATE_LIMIT) -> Column:
    """Flag finite values above ``threshold``; by default, those in the Unhealthy category."""
    return (pm2_5 > threshold) & (pm2_5 < math.inf)


def aqi_category(pm2_5: Column) -> Column:
    """Classify PM2.5 as Good, Moderate or Unhealthy, or as Unknown if null or non-finite."""
    good, moderate, unhealthy, unknown = CATEGORIES
    category = F.when(pm2_5 <= GOOD_LIMIT, good).when(pm2_5 <= MODERATE_LIMIT, moderate)
    return F.when(is_finite(pm2_5), category.otherwise(unhealthy)).otherwise(unknown)


def rate_of_change(value: Column, previous: Column) -> Column:
    """Return the change as a fraction of the previous value, or 0 if undefined."""
    return F.coalesce(F.try_divide(value - previous, previous), F.lit(0.0))


def is_strictly_increasing(first: Column, second: Column, third: Column) -> Column:
    """Check whether three values strictly increase; null if missing values make it indeterminate."""
    return (first < second) & (second < third)


def two_decimals(value: Column) -> Column:
    """Round half away from zero to two decimals, tolerating floating-point summation error."""
    return F.round(value + F.signum(value) * EPSILON, 2)

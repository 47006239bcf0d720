"""Aggregates that stay exact for constant columns, such as those of a stuck sensor.

Summing the same number many times accumulates floating-point error, which shows up as a small
spurious variance. These aggregates compare the minimum and maximum to detect constant columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(value: Column) -> Column:
    """Return whether a group has more than one distinct value, or null if it has no values."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return F.when(has_variation(value), F.avg(value)).otherwise(F.min(value))


def sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean, or null if there are no values."""
    return F.when(~has_variation(value), 0.0).otherwise(
        F.var_pop(value) * F.count(value)
    )


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two non-null values."""
    return F.sqrt(F.try_divide(sum_squared_deviations(value), F.count(value) - 1))


def filled_stddev(value: Column) -> Column:
    """Return the sample standard deviation the column would have after mean imputation.

    Imputed values add to the row count but have zero deviation, so no second pass is needed.
    """
    return F.sqrt(F.try_divide(sum_squared_deviations(value), F.count("*") - 1))


def pearson(left: Column, right: Column, min_stddev: float = 0.0) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant."""
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    x_stddev = F.stddev_samp(x)
    y_stddev = F.stddev_samp(y)
    is_defined = (
        has_variation(x) & has_variation(y) & (F.least(x_stddev, y_stddev) > min_stddev)
    )
    coefficient = F.covar_samp(x, y) / x_stddev / y_stddev
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    error = actual - predicted
    return F.sqrt(F.avg(error * error))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant."""
    error = actual - predicted
    return 1 - F.try_divide(F.sum(error * error), sum_squared_deviations(actual))

"""One least-squares next-hour model per region, solved in SQL from the region's covariances."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.forecasting.next_hour import LABEL, examples
from airloom.functions.measures import EPSILON
from airloom.functions.statistics import rmse
from airloom.schemas import MEASURE_COLUMNS

MIN_EXAMPLES = 30
# Below this determinant of their correlation matrix, the features count as collinear.
MIN_DETERMINANT = 1e-6

_VARIABLES = (*MEASURE_COLUMNS, LABEL)


def _covariance_column_name(first: str, second: str) -> str:
    return "_".join(["cov", *sorted((first, second))])


def _determinant(solving_for: str | None = None) -> Column:
    """That of the features' covariances; for Cramer's rule, with the label in one's place."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [
            F.col(_covariance_column_name(row, LABEL if name == solving_for else name))
            for name in MEASURE_COLUMNS
        ]
        for row in MEASURE_COLUMNS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _is_solvable() -> Column:
    variances = [F.col(_covariance_column_name(name, name)) for name in MEASURE_COLUMNS]
    are_independent = _determinant() >= MIN_DETERMINANT * math.prod(variances)
    return (F.sqrt(F.least(*variances)) >= EPSILON) & are_independent


def _weighted_sum(prefix: str) -> Column:
    return sum(F.col(f"coef_{name}") * F.col(prefix + name) for name in MEASURE_COLUMNS)


def fit_region_linear_models(
    readings: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """The intercept, coefficients and RMSE of each region that has enough examples.

    They are null if a feature is constant or the features are collinear. A region has at most one
    example per hour, so a window can hold it. That gives true residuals without another shuffle.
    """
    moments = {
        "example_count": F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in _VARIABLES},
        **{
            _covariance_column_name(*pair): F.covar_samp(*pair)
            for pair in combinations_with_replacement(_VARIABLES, 2)
        },
    }
    coefficients = {
        f"coef_{name}": _determinant(name) / F.col("determinant")
        for name in MEASURE_COLUMNS
    }
    region = Window.partitionBy("region")
    return (
        examples(readings)
        .withColumns({name: moment.over(region) for name, moment in moments.items()})
        .filter(F.col("example_count") >= min_examples)
        .withColumn("determinant", F.when(_is_solvable(), _determinant()))
        .withColumns(coefficients)
        .withColumn("intercept", F.col(f"mean_{LABEL}") - _weighted_sum("mean_"))
        .groupBy("region")
        .agg(
            *(
                F.first(name).alias(name)
                for name in ("example_count", "intercept", *coefficients)
            ),
            rmse(F.col(LABEL), F.col("intercept") + _weighted_sum("")).alias("rmse"),
        )
    )

"""Measure how much of the row-level forest's accuracy is due to target leakage."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.forecasting.forest import (
    LEAK_FREE_FEATURES,
    ROW_FEATURES,
    ForestSize,
    fit_forest,
    predict,
)
from airloom.forecasting.splits import split_by_key
from airloom.functions.statistics import r_squared, rmse
from airloom.session import run_concurrently

_FEATURES_BY_MODEL = {
    "forest_with_rate": ROW_FEATURES,
    "forest_without_rate": LEAK_FREE_FEATURES,
}


def compare_feature_sets(
    features_df: DataFrame, size: ForestSize = ForestSize()
) -> DataFrame:
    """Evaluate four PM2.5 predictors on the same test set.

    The rate of change is derived from the label, so ``lag_and_rate``, which simply inverts that
    calculation, is nearly exact. The leakage-free comparison is ``forest_without_rate`` against
    ``lag_alone``. Rows are split by key, so duplicates of test rows never enter the training set.
    """
    split_df = split_by_key(features_df)
    train_df = split_df.filter(~F.col("is_test"))
    test_df = split_df.filter("is_test")
    fit_tasks = (
        partial(fit_forest, train_df, feature_cols, size=size)
        for feature_cols in _FEATURES_BY_MODEL.values()
    )
    for name, model in zip(
        _FEATURES_BY_MODEL, run_concurrently(features_df.sparkSession, fit_tasks)
    ):
        test_df = predict(model, test_df, name)

    label, lag = F.col("pm2_5"), F.col("pm2_5_lag1")
    predictors = {
        **{name: F.col(name) for name in _FEATURES_BY_MODEL},
        "lag_and_rate": lag * (1 + F.col("pm2_5_rate_change")),
        "lag_alone": lag,
    }

    def score(name: str, prediction: Column) -> Column:
        return F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("test_count"),
            rmse(label, prediction).alias("rmse"),
            r_squared(label, prediction).alias("r2"),
        )

    scores = F.array(*(score(*predictor) for predictor in predictors.items()))
    return test_df.agg(scores.alias("scores")).select(F.inline("scores"))

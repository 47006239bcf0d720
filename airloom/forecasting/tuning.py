"""Tune a forest's tree count and maximum depth with cross-validation."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting import growth
from airloom.forecasting.forest import (
    ROW_FEATURES,
    ForestSize,
    InvalidTrainingDataError,
    TrainingSet,
    get_subforest_sizes,
    fit_subforests,
    mean_prediction_sql,
    training_set,
)
from airloom.forecasting.splits import SEED
from airloom.functions.statistics import rmse
from airloom.session import run_concurrently
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize


class TuningGrid(NamedTuple):
    """The hyperparameter grid and the number of cross-validation folds."""

    num_trees: Sequence[int] = (10, 20, 50)
    max_depth: Sequence[int] = (5, 10, 15)
    folds: int = 3

    def sizes(self) -> list[ForestSize]:
        return [ForestSize(*size) for size in product(self.num_trees, self.max_depth)]


def assign_folds(examples_df: DataFrame, folds: int) -> DataFrame:
    """Assign random folds, independent of earlier splits, and materialize them for stability."""
    folds_df = examples_df.withColumn("fold", (F.rand(SEED << 20) * folds).cast("int"))
    return materialize(folds_df, "folds")


def cross_validate(
    examples_df: DataFrame,
    feature_cols: Sequence[str] = ROW_FEATURES,
    label_col: str = "pm2_5",
    grid: TuningGrid = TuningGrid(),
) -> dict[ForestSize, float]:
    """Return the mean k-fold validation RMSE for each forest size.

    Trees are independent, so the first trees of a large forest form a smaller forest. Only the
    largest tree count is trained, and one pass over the validation fold scores every tree count.
    """
    folds_df = assign_folds(examples_df.select(*feature_cols, label_col), grid.folds)
    with training_set(folds_df, feature_cols, label_col, "fold") as data:
        folds = [row.fold for row in folds_df.select("fold").distinct().collect()]
        if len(folds) < 2:
            raise InvalidTrainingDataError(
                "There are too few examples to hold some of them out"
            )
        return (
            _cross_validate_by_truncation
            if data.is_spread
            else _cross_validate_subforests
        )(data, folds, grid)


def _cross_validate_by_truncation(
    data: TrainingSet, folds: Sequence[int], grid: TuningGrid
) -> dict[ForestSize, float]:
    """Train only the deepest trees and truncate them to evaluate the smaller depths."""
    max_size = ForestSize(max(grid.num_trees), max(grid.max_depth))
    forests = growth.grow_forests(
        data.rows, len(data.bins.getInputCols()), *max_size, folds
    )
    rmse_by_size = growth.compute_validation_rmse(
        data.rows, forests, grid.num_trees, grid.max_depth
    )
    return {size: rmse_by_size[size] for size in grid.sizes()}


def _cross_validate_subforests(
    data: TrainingSet, folds: Sequence[int], grid: TuningGrid
) -> dict[ForestSize, float]:
    sizes = get_subforest_sizes(*grid.num_trees)
    subforest_counts = {
        num_trees: count for count, num_trees in enumerate(accumulate(sizes), start=1)
    }
    parallelism = data.groves_at_once(max(grid.max_depth))

    def evaluate_fold(depth: int, fold: int) -> Sequence[float]:
        is_validation = F.col("fold") == fold
        subforests = fit_subforests(
            data.rows.filter(~is_validation), sizes, depth, parallelism
        )
        scored_df = PipelineModel(subforests).transform(data.rows.filter(is_validation))
        predictions = (
            F.expr(mean_prediction_sql(subforests[: subforest_counts[num_trees]]))
            for num_trees in grid.num_trees
        )
        return scored_df.agg(
            *(rmse(F.col("label"), prediction) for prediction in predictions)
        ).first()

    trials = list(product(sorted(grid.max_depth, reverse=True), folds))
    tasks = (partial(evaluate_fold, *trial) for trial in trials)
    errors = run_concurrently(
        data.rows.sparkSession, tasks, math.ceil(parallelism / len(sizes))
    )
    rmse_by_trial = dict(zip(trials, errors))
    return {
        ForestSize(num_trees, depth): fmean(
            rmse_by_trial[depth, fold][index] for fold in folds
        )
        for index, num_trees in enumerate(grid.num_trees)
        for depth in grid.max_depth
    }


def select_best_size(rmse_by_size: dict[ForestSize, float]) -> ForestSize:
    """Return the size with the lowest RMSE, breaking ties by fewer trees, then smaller depth."""
    return min(rmse_by_size, key=lambda size: (rmse_by_size[size], size))


def build_grid_report(
    spark: SparkSession, rmse_by_size: dict[ForestSize, float]
) -> DataFrame:
    """Return the ``cross_validate`` results as a DataFrame, with the best size flagged."""
    rows = [
        (*size, rmse_by_size[size], size == select_best_size(rmse_by_size))
        for size in sorted(rmse_by_size)
    ]
    return create_small_dataframe(
        spark, rows, "num_trees int, max_depth int, cv_rmse double, is_best boolean"
    )

"""Vectorized random forest inference that exactly matches MLlib's predictions.

MLlib evaluates all trees for one row at a time, so no tree stays in the CPU cache. This module
evaluates one tree at a time on a whole batch. Predictions are summed in MLlib's order so that
floating-point rounding is identical.
"""

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.forecasting.histograms import NUM_BINS, Cells, LeafRouter, Tree, pick

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The trees of each subforest, keyed by its prediction column name.
Subforests = dict[str, Sequence[Tree]]

_NODE_PATTERN = re.compile(
    r"^( +)(?:If \(feature (\d+) <= (\d+)\.\d+\)|Predict: (\S+))$", re.MULTILINE
)


def as_arrays(model: DecisionTreeRegressionModel) -> Tree:
    """Parse a tree trained on binned features from its full-precision debug string."""
    nodes = sorted(
        _NODE_PATTERN.findall(model.toDebugString), key=lambda node: len(node[0])
    )
    if len(nodes) != model.numNodes:
        raise ValueError("The tree does not split on the order of bins")
    _, features, bins, means = zip(*nodes)
    is_internal = np.array([not mean for mean in means])
    return Tree(
        np.array([feature or 0 for feature in features], np.uint16),
        np.array([threshold or NUM_BINS for threshold in bins], np.uint8),
        np.int32(
            np.where(is_internal, 2 * is_internal.cumsum() - 1, np.arange(len(nodes)))
        ),
        np.ones(len(nodes)),
        np.array([float(mean or 0) for mean in means]),
        np.empty((0, 0), np.uint16),
    )


def votes(subforests: Subforests, depth: int, bin_cols: Sequence[str]) -> Column:
    """Return a struct of each subforest's mean prediction for ``bin_cols``. Supports streaming."""
    compact_subforests = {
        name: [
            (tree._replace(counts=None, sums=None, candidates=None), tree.means)
            for tree in trees
        ]
        for name, trees in subforests.items()
    }

    @F.arrow_udf(", ".join(f"{name} double" for name in subforests))
    def vote(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        predictors = [
            [
                (LeafRouter(tree, len(bin_cols), depth), means)
                for tree, means in subforest
            ]
            for subforest in compact_subforests.values()
        ]
        for batch in batches:
            columns = batch if len(bin_cols) > 1 else [batch]
            if cols_with_nulls := [
                name for name, column in zip(bin_cols, columns) if column.null_count
            ]:
                raise ValueError(
                    f"Cannot predict: values are missing in {', '.join(cols_with_nulls)}"
                )
            cells = Cells(np.stack(columns, axis=1).view(np.uint8))
            row_ids = np.arange(len(cells.bins))
            predictions = [
                sum(
                    pick(means, router.leaves(cells, row_ids))
                    for router, means in subforest
                )
                / len(subforest)
                for subforest in predictors
            ]
            yield pa.StructArray.from_arrays(predictions, list(compact_subforests))

    return vote(*(F.col(name).cast("byte") for name in bin_cols))

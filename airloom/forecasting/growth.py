"""Train forests on large datasets level by level, with one Spark job per level across all trees.

Examples are range-partitioned by cell (their combination of feature bins), so each task visits few
of a tree's nodes and shuffles only the non-empty histogram bins. These are grouped by tree to find
the splits. The driver holds the trees but never collects examples. The lower levels of deep trees
are grown in a single job; see ``branches``.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.forecasting import branches, histograms
from airloom.forecasting.histograms import NUM_BINS, Tree, find_best_splits
from airloom.forecasting.splits import SEED
from airloom.functions.measures import EPSILON
from airloom.sinks.files import range_partition

# Sentinel fold ID: holding it out trains on all examples.
NO_FOLD = -1
_ROWS_PER_TASK = 2_000_000
_BINS_PER_LONG = 62 // histograms.BIN_BITS
# Branches start below these levels, and only once they are small enough to fit in task memory.
_TOP_LEVELS = 4
DRAWS_PER_BRANCH = 2_000_000
# Histograms shuffle much less data when few levels remain or samples far outnumber their slots.
_LEAST_BRANCH_LEVELS = 7
_DRAWS_PER_SLOT = 8

ForestsByFold = dict[int, list[Tree]]


def task_count(rows: int, target_tasks: int, cores: int) -> int:
    """Return the task count, exceeding one task per core only when needed to bound memory.

    Extra tasks are costly because each one loads all trees at every level.
    """
    return max(min(target_tasks, cores), math.ceil(rows / _ROWS_PER_TASK))


def _encode_cell_key(bins: Sequence[str]) -> Column:
    """Bit-pack bins into a long after a leading 1, or use one character each if they don't fit."""
    bin_cols = [F.col(name).cast("int") for name in bins]
    if len(bins) > _BINS_PER_LONG:
        return F.concat(*map(F.char, bin_cols))
    return reduce(
        lambda acc, bin_col: acc * NUM_BINS + bin_col, bin_cols, F.lit(1).cast("long")
    )


def partition_by_cell(
    binned_df: DataFrame,
    bins: Sequence[str],
    label: Column,
    fold: Column,
    num_partitions: int,
) -> DataFrame:
    """Range-partition examples by cell, one row each. A skewed cell may span several partitions.

    The ``lot`` column is a random bootstrap bucket that determines which trees sample the example.
    """
    row_hash = F.xxhash64(F.lit(SEED), F.monotonically_increasing_id())
    cells_df = binned_df.select(
        _encode_cell_key(bins).alias("cell"),
        fold.cast("short").alias("fold"),
        label.alias("label"),
        F.pmod(row_hash, F.lit(histograms.NUM_BOOTSTRAP_BUCKETS))
        .cast("short")
        .alias("lot"),
    )
    cores = binned_df.sparkSession.sparkContext.defaultParallelism
    rounded_partitions = (
        num_partitions
        if num_partitions < cores
        else cores * math.ceil(num_partitions / cores)
    )
    return range_partition(cells_df, "cell", partitions=rounded_partitions)


def pack_into_blocks(cells_df: DataFrame) -> DataFrame:
    """Pack ``partition_by_cell`` rows into arrays to avoid row-by-row conversion on each pass."""
    return cells_df.mapInArrow(histograms.pack, histograms.BLOCKS_SCHEMA)


def _sample_level_features(
    tree_index: int, depth: int, num_nodes: int, features: int
) -> np.ndarray:
    """Sample a third of the features for each node at one level of a tree."""
    return histograms.sample_candidate_features(
        [SEED, tree_index, depth], num_nodes, features
    )


def _create_leaves(
    first: int, counts: np.ndarray, sums: np.ndarray, candidates: np.ndarray
) -> Tree:
    num_leaves = len(counts)
    node_ids = np.arange(first, first + num_leaves, dtype=np.int32)
    feature_ids = np.zeros(num_leaves, np.uint16)
    sentinel_bins = np.full(num_leaves, NUM_BINS, np.uint8)
    return Tree(feature_ids, sentinel_bins, node_ids, counts, sums, candidates)


def _add_tree_level(
    tree: Tree, splits: np.ndarray, split_indices: np.ndarray, candidates: np.ndarray
) -> Tree:
    """Return a copy of the tree with two new leaves under each open node in ``split_indices``."""
    num_nodes = len(tree.left)
    selected_splits = splits[split_indices]
    parents = tree.first_open + split_indices
    leaves = _create_leaves(
        num_nodes,
        selected_splits["counts"].ravel(),
        selected_splits["sums"].ravel(),
        candidates,
    )
    new_tree = Tree(*map(np.concatenate, zip(tree[:-1], leaves[:-1])), candidates)
    new_tree.counts[tree.first_open : num_nodes] = splits["counts"].sum(axis=1)
    new_tree.sums[tree.first_open : num_nodes] = splits["sums"].sum(axis=1)
    new_tree.feature[parents], new_tree.bin[parents] = (
        selected_splits["feature"],
        selected_splits["bin"],
    )
    new_tree.left[parents] = leaves.left[::2]
    return new_tree


@contextmanager
def _shared(rows: DataFrame, forests: ForestsByFold) -> Iterator[Broadcast]:
    tree_tuples = {fold: [*map(tuple, trees)] for fold, trees in forests.items()}
    forests_bc = rows.sparkSession.sparkContext.broadcast(tree_tuples)
    try:
        yield forests_bc
    finally:
        forests_bc.destroy()


def _strip_node_stats(forests: ForestsByFold) -> ForestsByFold:
    return {
        fold: [tree._replace(counts=None, sums=None) for tree in trees]
        for fold, trees in forests.items()
    }


def _level_splits(
    rows: DataFrame, forests: ForestsByFold, depth: int
) -> list[tuple[int, int, bytes]]:
    with _shared(rows, _strip_node_stats(forests)) as forests_bc:
        return (
            rows.mapInArrow(
                partial(histograms.histograms, forests_bc, depth),
                histograms.HISTOGRAMS_SCHEMA,
            )
            .groupBy("fold", "tree")
            .applyInArrow(
                lambda group: find_best_splits(forests_bc, group), histograms.SPLITS
            )
            .collect()
        )


def _should_grow_branches(forests: ForestsByFold, depth: int, max_depth: int) -> bool:
    if depth < _TOP_LEVELS or max_depth - depth < _LEAST_BRANCH_LEVELS:
        return False
    return all(
        tree.counts[tree.first_open :].max(initial=0) <= DRAWS_PER_BRANCH
        and tree.counts[0]
        <= _DRAWS_PER_SLOT * 2**max_depth * tree.candidates.shape[1] * NUM_BINS
        for trees in forests.values()
        for tree in trees
    )


def _grow_branches(rows: DataFrame, forests: ForestsByFold, depths: range) -> None:
    """Add all levels in ``depths`` to the trees, shuffling the sampled cells by open node once."""
    num_samples = sum(tree.counts[0] for trees in forests.values() for tree in trees)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * max(1, math.ceil(num_samples / DRAWS_PER_BRANCH / cores))
    with _shared(rows, _strip_node_stats(forests)) as forests_bc:
        group_by_node = partial(
            histograms.per_tree, branches.cells_by_node, forests_bc, depths.start
        )
        grow_branch = partial(branches.grow, SEED, depths, EPSILON)
        split_rows = (
            rows.mapInArrow(group_by_node, branches.CELLS_SCHEMA)
            .repartition(num_partitions, "fold", "tree", "node")
            .groupBy("fold", "tree", "node")
            .applyInArrow(lambda group: grow_branch(group), branches.SPLITS_SCHEMA)
            .collect()
        )
    for (fold, tree_index, _), level_rows in groupby(
        sorted(split_rows), lambda row: row[:3]
    ):
        splits = np.frombuffer(
            b"".join(row.splits for row in level_rows), histograms.SPLIT_DTYPE
        )
        split_indices = np.flatnonzero(splits["gain"] >= EPSILON)
        empty_candidates = np.empty((2 * len(split_indices), 0), np.uint16)
        forests[fold][tree_index] = _add_tree_level(
            forests[fold][tree_index], splits, split_indices, empty_candidates
        )


def grow_forests(
    rows: DataFrame,
    features: int,
    num_trees: int,
    max_depth: int,
    holdout_folds: Sequence[int] = (NO_FOLD,),
) -> ForestsByFold:
    """Train one forest per held-out fold on the remaining examples from ``pack_into_blocks``."""
    roots = [
        _create_leaves(
            0,
            np.zeros(1),
            np.zeros(1),
            _sample_level_features(tree_index, 0, 1, features),
        )
        for tree_index in range(num_trees)
    ]
    forests = {fold: list(roots) for fold in holdout_folds}
    # With max_depth=0 the root cannot split, but one pass is still needed to compute its mean.
    min_gain = EPSILON if max_depth else math.inf
    for depth in range(max(max_depth, 1)):
        if _should_grow_branches(forests, depth, max_depth):
            _grow_branches(rows, forests, range(depth, max_depth))
            break
        if not (level_rows := _level_splits(rows, forests, depth)):
            break
        for fold, tree_index, split_bytes in level_rows:
            splits = np.frombuffer(split_bytes, histograms.SPLIT_DTYPE)
            split_indices = np.flatnonzero(splits["gain"] >= min_gain)
            candidates = _sample_level_features(
                tree_index, depth + 1, 2 * len(split_indices), features
            )
            forests[fold][tree_index] = _add_tree_level(
                forests[fold][tree_index], splits, split_indices, candidates
            )
    return forests


def compute_validation_rmse(
    rows: DataFrame,
    forests: ForestsByFold,
    num_trees: Sequence[int],
    depths: Sequence[int],
) -> dict[tuple[int, int], float]:
    """Return the mean RMSE across held-out folds, keyed by number of trees and depth."""
    with _shared(rows, forests) as forests_bc:
        compute_errors = partial(
            histograms.squared_errors, forests_bc, num_trees, depths
        )
        rmse_df = (
            rows.mapInArrow(compute_errors, histograms.ERRORS_SCHEMA)
            .groupBy("num_trees", "max_depth", "fold")
            .agg(F.sqrt(F.sum("squares") / F.sum("examples")).alias("rmse"))
            .groupBy("num_trees", "max_depth")
            .agg(F.avg("rmse"))
        )
        return {
            (tree_count, depth): rmse for tree_count, depth, rmse in rmse_df.collect()
        }

"""Grow the lower levels of deep trees in one job, as one *branch* (subtree) per open node.

Deep in a tree, a histogram has about as many non-empty slots as its node has cells, and each level
would route and shuffle them all again. Instead, the sampled cells are grouped by open node once.

This module is pickled by value for executors, so ``histograms`` is its only allowed package import.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from airloom.forecasting.histograms import (
    NUM_BINS,
    Cells,
    LeafRouter,
    sample_candidate_features,
    joined,
    pick,
    find_node_splits,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = (
    "fold bigint, tree bigint, node bigint, bins binary, counts binary, sums binary"
)
SPLITS_SCHEMA = "fold bigint, tree bigint, depth bigint, node bigint, splits binary"


def cells_by_node(
    router: LeafRouter, among: Cells, counts: np.ndarray, sums: np.ndarray
) -> Iterator[dict[str, int | bytes]]:
    """Yield the bins, counts and label sums of the sampled cells in each open node of a tree."""
    cell_ids = np.flatnonzero(counts > 0)
    node_ids = router.leaves(among, cell_ids)
    node_dtype = np.min_scalar_type(len(router.tree.left))
    cell_ids = pick(cell_ids, node_ids.astype(node_dtype).argsort(stable=True))
    columns = {
        "bins": among.bins.take(cell_ids, axis=0),
        "counts": np.uint32(pick(counts, cell_ids)),
        "sums": pick(sums, cell_ids),
    }
    node_sizes = np.bincount(node_ids)
    first_open = router.tree.first_open
    end_offsets = node_sizes.cumsum()
    for node in (first_open + np.flatnonzero(node_sizes[first_open:])).tolist():
        node_slice = slice(end_offsets[node] - node_sizes[node], end_offsets[node])
        yield {"node": node} | {
            name: values[node_slice].tobytes() for name, values in columns.items()
        }


def grow(seed: int, depths: range, min_gain: float, parts: pa.Table) -> pa.Table:
    """Return the best splits at each level of one branch, given all its ``cells_by_node`` rows."""
    branch_key = {name: parts[name][0].as_py() for name in ("fold", "tree", "node")}
    bins, sums = joined(parts, "bins", np.uint8), joined(parts, "sums", float).copy()
    counts = joined(parts, "counts", np.uint32).astype(float)
    num_features = len(bins) // len(counts)
    cell_offsets, node_ids = np.arange(0, len(bins), num_features), np.zeros(
        len(counts), np.intp
    )
    levels, num_nodes = [], 1
    for depth in depths:
        candidates = sample_candidate_features(
            [seed, branch_key["tree"], depth, branch_key["node"]],
            num_nodes,
            num_features,
        )
        hists = np.empty((2, *candidates.shape, NUM_BINS))
        node_offsets = node_ids * NUM_BINS
        for i, feature_ids in enumerate(candidates.T):
            slots = node_offsets + pick(
                bins, cell_offsets + pick(np.intp(feature_ids), node_ids)
            )
            for hist, weights in zip(hists, (counts, sums)):
                hist[:, i] = np.bincount(slots, weights, num_nodes * NUM_BINS).reshape(
                    num_nodes, NUM_BINS
                )
        splits = find_node_splits(candidates, *hists)
        levels.append(branch_key | {"depth": depth, "splits": splits.tobytes()})

        is_split = splits["gain"] >= min_gain
        if depth == depths[-1] or not (num_nodes := 2 * int(is_split.sum())):
            break
        if not is_split.all():
            is_active = pick(is_split, node_ids)
            cell_offsets, node_ids, counts, sums = (
                arr[is_active] for arr in (cell_offsets, node_ids, counts, sums)
            )
        bin_offsets = cell_offsets + pick(np.intp(splits["feature"]), node_ids)
        goes_right = pick(bins, bin_offsets) > pick(splits["bin"], node_ids)
        node_ids = pick(2 * is_split.cumsum() - 2, node_ids) + goes_right
    return pa.Table.from_pylist(levels).select(SPLITS_SCHEMA.split()[::2])

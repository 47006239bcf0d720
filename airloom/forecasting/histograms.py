"""Executor-side computations for random forest training: node histograms and best splits.

A *cell* is a group of examples with identical binned features, which follow the same path through
any tree. Each tree gives every example a Poisson(1) bootstrap weight. Splits depend only on
weighted counts and label sums, so these can be aggregated per cell without losing information.

This module is sent to executors with the task, so it must not import the rest of the package.
"""

import io
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_BITS = 5
NUM_BINS = 2**BIN_BITS
NUM_BOOTSTRAP_BUCKETS = 2**14
# These limit task memory. Each block emits its own histograms, so larger blocks shuffle less data.
ROWS_PER_BLOCK = 2_500_000
CELLS_PER_BLOCK = 80_000
_ROWS_PER_CHUNK = 1_024
_TREES_PER_CHUNK = 50
# A per-cell matrix product is only worthwhile for cells with more examples than this.
_SMALL_CELL_THRESHOLD = 16
_TOP_SPLITS = 1_023
_WORD_BITS = 64

BLOCKS_SCHEMA = "bins binary, sizes binary, fold binary, label binary, lot binary"
HISTOGRAMS_SCHEMA = "fold bigint, tree bigint, slots binary, counts binary, sums binary"
SPLITS = "fold bigint, tree bigint, splits binary"
ERRORS_SCHEMA = (
    "fold bigint, num_trees bigint, max_depth bigint, examples bigint, squares double"
)

# ``counts`` and ``sums`` each hold the values for the left and right child.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "u2"),
        ("bin", "u1"),
        ("gain", "f8"),
        ("counts", "f8", 2),
        ("sums", "f8", 2),
    ]
)


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid. Bounds checks would cost twice the lookup."""
    return values.take(places, mode="wrap")


class Tree(NamedTuple):
    """A decision tree stored as arrays of nodes in level order.

    Bins above a node's ``bin`` go to the right child, ``left + 1``. A leaf points to itself.
    ``candidates`` holds the candidate split features for the open nodes in the last level.
    """

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    candidates: np.ndarray

    @property
    def first_open(self) -> int:
        return len(self.left) - len(self.candidates)

    @property
    def means(self) -> np.ndarray:
        return self.sums / np.maximum(self.counts, 1)

    def paths(
        self,
        bins: np.ndarray,
        cell_ids: np.ndarray,
        depth: int,
        nodes: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield each cell's node after 0 to ``depth`` steps from ``nodes`` (default: the root)."""
        feature = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        row_offsets = cell_ids * bins.shape[1]
        nodes = np.zeros(len(cell_ids), np.intp) if nodes is None else nodes
        yield nodes
        for _ in range(depth):
            indices = pick(feature, nodes)
            indices += row_offsets
            goes_right = pick(bins, indices) > pick(self.bin, nodes)
            nodes = pick(left, nodes)
            nodes += goes_right
            yield nodes


class Cells:
    """Binned feature rows, with a bitmask of ``used`` bins per feature and encoded bin pairs."""

    def __init__(self, bins: np.ndarray):
        self.bins = np.ascontiguousarray(bins)
        columns = np.ascontiguousarray(bins.T)
        self.used = np.bitwise_or.reduce(np.uint32(1) << columns, axis=1, keepdims=True)
        self.pairs = [
            np.ravel_multi_index(pair, [NUM_BINS] * len(pair))
            for pair in batched(columns, 2)
        ]


class LeafRouter:
    """Routes cells to the leaves of a tree no deeper than ``depth``.

    Bitmask lookups resolve the top levels in one step. Similar cells reach few distinct nodes, so
    up to 64 of those nodes are assigned a bit, and each bin maps to a mask of its reachable nodes.
    ANDing the masks of a cell's bins leaves a single bit, which identifies its node.
    """

    def __init__(self, tree: Tree, features: int, depth: int):
        parents = np.flatnonzero(tree.left != np.arange(len(tree.left)))
        self.tree = tree
        self._parents = parents[:_TOP_SPLITS].copy()
        self._reach = np.full(
            (features, 2 * len(self._parents) + 1), 2**NUM_BINS - 1, np.uint32
        )
        self._level_ends, start = [], 0
        for _ in range(depth):
            end = parents.searchsorted(2 * start + 1)
            level = self._parents[start:end]
            left = tree.left[level]
            feature = tree.feature[level]
            left_mask = np.uint32((np.int64(2) << tree.bin[level]) - 1)
            self._reach[:, left] = self._reach[:, left + 1] = self._reach[:, level]
            self._reach[feature, left] &= left_mask
            self._reach[feature, left + 1] &= ~left_mask
            self._level_ends.append(start := end)

    def leaves(self, cells: Cells, cell_ids: np.ndarray) -> np.ndarray:
        """Return the leaf index for each cell in ``cell_ids``."""
        is_reachable = (self._reach & cells.used).all(axis=0)
        active_splits = np.flatnonzero(is_reachable[1::2] & is_reachable[2::2])
        num_resolved = (
            active_splits[_WORD_BITS - 1]
            if len(active_splits) >= _WORD_BITS
            else len(self._parents)
        )
        is_reachable[self._parents[:num_resolved]] = False
        frontier = np.flatnonzero(is_reachable[: 2 * num_resolved + 1])
        reachability = (
            self._reach[:, None, frontier]
            >> np.arange(NUM_BINS, dtype=np.uint64)[:, None]
            & 1
        )
        bin_masks = reachability @ (1 << np.arange(len(frontier), dtype=np.uint64))
        pair_masks = (
            reduce(np.bitwise_and.outer, pair) for pair in batched(bin_masks, 2)
        )
        cell_masks = reduce(np.bitwise_and, map(pick, pair_masks, cells.pairs))
        nodes = pick(frontier, np.bitwise_count(pick(cell_masks, cell_ids) - 1))
        if steps := sum(int(end > num_resolved) for end in self._level_ends):
            (nodes,) = islice(
                self.tree.paths(cells.bins, cell_ids, steps, nodes), steps, None
            )
        return nodes


class CellBlock(NamedTuple):
    """Per-cell ``bins`` and ``sizes``, largest cell first, with the examples in the same order."""

    bins: np.ndarray
    sizes: np.ndarray
    fold: np.ndarray
    label: np.ndarray
    lot: np.ndarray

    @property
    def cell(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def _deserialize_forests(shared: Broadcast) -> dict[int, list[Tree]]:
    """Rebuild each validation fold's trees. They are broadcast as tuples to avoid an import."""
    return {
        fold: [Tree(*tree) for tree in trees] for fold, trees in shared.value.items()
    }


def _decode_cell_keys(keys: pa.Array) -> np.ndarray:
    """Decode each integer or string cell key into a row of bins."""
    first_key = keys[0].as_py()
    if isinstance(first_key, str):
        packed = keys.cast(pa.binary(len(first_key))).buffers()[1]
        return np.frombuffer(packed, np.uint8, len(keys) * len(first_key)).reshape(
            len(keys), -1
        )
    int_keys = keys.to_numpy()
    shifts = reversed(range(0, first_key.bit_length() - 1, BIN_BITS))
    return np.stack(
        [np.uint8(int_keys >> shift & NUM_BINS - 1) for shift in shifts], axis=1
    )


def _split_into_blocks(batches: Sequence[pa.RecordBatch]) -> Iterator[CellBlock]:
    rows = pa.concat_batches(batches)
    bins = _decode_cell_keys(rows["cell"])
    order = np.lexsort(np.ascontiguousarray(bins.T[::-1]))
    bins = bins.take(order, axis=0)
    is_new_cell = reduce(np.logical_or, (bins[1:] != bins[:-1]).T)
    starts = np.flatnonzero(np.append(True, is_new_cell))
    sizes = np.diff(starts, append=len(rows))
    columns = [rows[name].to_numpy() for name in ("fold", "label", "lot")]
    for chunk in np.array_split(
        np.arange(len(sizes)), math.ceil(len(sizes) / CELLS_PER_BLOCK)
    ):
        cell_ids = chunk[np.argsort(-sizes[chunk], stable=True)]
        cell_starts = starts[cell_ids]
        counts = sizes[cell_ids]
        offsets = np.repeat(cell_starts + counts - counts.cumsum(), counts)
        row_ids = order[offsets + np.arange(len(offsets))]
        yield CellBlock(
            bins[cell_starts],
            np.int32(counts),
            *(column[row_ids] for column in columns),
        )


def _serialize_block(block: CellBlock) -> pa.RecordBatch:
    buffers = [io.BytesIO() for _ in block]
    for buffer, values in zip(buffers, block):
        np.save(buffer, values)
    return pa.record_batch(
        [[buffer.getvalue()] for buffer in buffers], list(block._fields)
    )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group unsorted examples into blocks of adjacent cells and serialize each block as a row."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        if (row_count := row_count + len(batch)) >= ROWS_PER_BLOCK:
            yield from map(_serialize_block, _split_into_blocks(pending))
            pending, row_count = [], 0
    if row_count:
        yield from map(_serialize_block, _split_into_blocks(pending))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[CellBlock]:
    for row in (row for batch in batches for row in zip(*batch.columns)):
        yield CellBlock(*(np.load(io.BytesIO(values.as_py())) for values in row))


def times_drawn(tree: int) -> np.ndarray:
    """Return a Poisson(1) weight per bootstrap bucket (``lot``), shuffled with a per-tree seed."""
    cdf = np.cumsum([0, *(math.exp(-1) / math.factorial(k) for k in range(12))])
    weights = np.repeat(
        np.arange(12, dtype=np.uint8),
        np.diff(np.rint(cdf * NUM_BOOTSTRAP_BUCKETS).astype(int)),
    )
    return np.random.default_rng(tree).permutation(weights)


def sample_candidate_features(
    seed: Sequence[int], num_nodes: int, features: int
) -> np.ndarray:
    """Sample a third of the features for each node, without replacement."""
    shuffled = np.random.default_rng(seed).random((num_nodes, features)).argsort()
    return shuffled[:, : math.ceil(features / 3)].astype(np.uint16)


def _compute_fold_contributions(
    block: CellBlock, rows: slice | np.ndarray, folds: Sequence[int]
) -> np.ndarray:
    """Return unweighted count and label terms per validation fold, zeroing that fold's examples."""
    fold, label = block.fold[rows], block.label[rows]
    terms = np.empty((2 * len(folds), len(label)))
    terms[::2] = fold != np.array(folds, fold.dtype)[:, None]
    np.multiply(terms[::2], label, out=terms[1::2])
    return terms


def _aggregate_large_cells(
    block: CellBlock, weights: np.ndarray, folds: Sequence[int]
) -> np.ndarray:
    """Aggregate large cells in batches of equal cell size, with one matrix product for all trees."""
    sizes = block.sizes[block.sizes > _SMALL_CELL_THRESHOLD]
    bucket_weights = np.ascontiguousarray(weights.T)
    totals = np.empty((len(weights), 2 * len(folds), len(sizes)))
    offset = 0
    for group_start, count in zip(*np.unique(-sizes, True, return_counts=True)[1:]):
        size = int(sizes[group_start])
        step = _ROWS_PER_CHUNK // size + 1
        for start in range(group_start, group_start + count, step):
            num_cells = min(step, group_start + count - start)
            rows = slice(offset, offset := offset + num_cells * size)
            buckets = block.lot[rows].reshape(num_cells, size)
            terms = (
                _compute_fold_contributions(block, rows, folds)
                .reshape(-1, num_cells, size)
                .swapaxes(0, 1)
            )
            chunks = (
                slice(i, i + _ROWS_PER_CHUNK) for i in range(0, size, _ROWS_PER_CHUNK)
            )
            partial_sums = (
                terms[..., chunk]
                @ bucket_weights.take(buckets[:, chunk], 0).astype(float)
                for chunk in chunks
            )
            totals[:, :, start : start + num_cells] = reduce(np.add, partial_sums).T
    return totals


def _compute_bootstrap_totals(
    block: CellBlock, weights: np.ndarray, folds: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each tree's weighted counts and label sums per cell, excluding each fold in turn.

    ``weights`` has one row per tree. Small cells are summed by position: the first example of
    every cell, then the second, and so on.
    """
    large_totals = _aggregate_large_cells(block, weights, folds)
    num_large = large_totals.shape[-1]
    sizes = block.sizes[num_large:]
    starts = (block.sizes.cumsum() - block.sizes)[num_large:]
    rows_by_rank = [starts[sizes > rank] + rank for rank in range(sizes.max(initial=1))]
    contributions = [
        (np.intp(block.lot[rows]), _compute_fold_contributions(block, rows, folds))
        for rows in rows_by_rank
    ]
    for tree_weights, tree_large_totals in zip(weights, large_totals):
        float_weights = tree_weights.astype(float)
        totals = np.zeros((len(tree_large_totals), len(block.sizes)))
        totals[:, :num_large] = tree_large_totals
        for buckets, terms in contributions:
            totals[:, num_large : num_large + len(buckets)] += terms * pick(
                float_weights, buckets
            )
        yield totals.reshape(len(folds), 2, -1)


def _build_sparse_histogram(
    router: LeafRouter, cells: Cells, counts: np.ndarray, sums: np.ndarray
) -> dict[str, bytes]:
    """Return the non-empty (open node, candidate feature, bin) slots with their counts and sums."""
    tree = router.tree
    bins = cells.bins
    cell_ids = np.flatnonzero(counts > 0)
    nodes = router.leaves(cells, cell_ids)
    is_reached = np.zeros(len(tree.left), bool)
    is_reached[nodes] = True
    active_nodes = np.flatnonzero(is_reached[tree.first_open :])
    # Cells in finalized leaves are counted in a dummy row, which is dropped.
    node_to_row = np.full(len(tree.left), len(active_nodes))
    node_to_row[tree.first_open + active_nodes] = np.arange(len(active_nodes))
    rows = pick(node_to_row, nodes)
    cell_offsets = cell_ids * bins.shape[1]
    slot_offsets = rows * NUM_BINS
    num_candidates = tree.candidates.shape[1]
    counts = pick(counts, cell_ids)
    sums = pick(sums, cell_ids)
    parts = []
    for candidate in range(num_candidates):
        features = np.append(tree.candidates[active_nodes, candidate], 0)
        slots = slot_offsets + pick(bins, cell_offsets + pick(features, rows))
        slot_counts = np.bincount(slots, counts)
        slot_sums = np.bincount(slots, sums)
        nonzero = np.flatnonzero(slot_counts[: len(active_nodes) * NUM_BINS] > 0)
        level_slots = (
            active_nodes[nonzero // NUM_BINS] * num_candidates + candidate
        ) * NUM_BINS + nonzero % NUM_BINS
        parts.append(
            (
                np.uint32(level_slots),
                np.uint32(slot_counts[nonzero]),
                slot_sums[nonzero],
            )
        )
    return dict(zip(("slots", "counts", "sums"), map(b"".join, zip(*parts))))


def per_tree(
    summarise: Callable[[LeafRouter, Cells, np.ndarray, np.ndarray], Iterable[dict]],
    shared: Broadcast,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``summarise`` to bootstrap totals per block and tree, excluding the validation fold."""
    forests, routers = _deserialize_forests(shared), {}
    tree_chunks = batched(range(max(map(len, forests.values()))), _TREES_PER_CHUNK)
    weights = {
        tree_ids: np.stack([*map(times_drawn, tree_ids)], axis=1).T
        for tree_ids in tree_chunks
    }
    for block in _blocks(batches):
        cells = Cells(block.bins)
        routers = routers or {
            (fold, tree_id): LeafRouter(tree, block.bins.shape[1], depth)
            for fold, trees in forests.items()
            for tree_id, tree in enumerate(trees)
            if len(tree.candidates)
        }
        for tree_ids in weights:
            for tree_id, totals in zip(
                tree_ids,
                _compute_bootstrap_totals(block, weights[tree_ids], [*forests]),
            ):
                records = [
                    {"fold": fold, "tree": tree_id, **summary}
                    for fold, train_totals in zip(forests, totals)
                    if (fold, tree_id) in routers
                    for summary in summarise(
                        routers[fold, tree_id], cells, *train_totals
                    )
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)


def histograms(
    shared: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partial histogram per block and tree, excluding the tree's validation fold."""
    return per_tree(
        lambda *args: [_build_sparse_histogram(*args)], shared, depth, batches
    )


def find_node_splits(
    candidates: np.ndarray, slot_counts: np.ndarray, slot_sums: np.ndarray
) -> np.ndarray:
    """Find the split with the largest variance reduction in each node's histogram."""

    def compute_child_totals(totals: np.ndarray) -> list[np.ndarray]:
        left = totals.reshape(-1, NUM_BINS).cumsum(axis=1, dtype=float)
        return [
            side.reshape(len(candidates), -1) for side in (left, left[:, -1:] - left)
        ]

    counts = compute_child_totals(slot_counts)
    sums = compute_child_totals(slot_sums)
    gains = sums[0] / np.maximum(counts[0], 1)
    gains -= sums[1] / np.maximum(counts[1], 1)
    gains /= np.maximum(counts[0][:, -1:], 1)
    gains *= gains
    gains *= counts[0] * counts[1]
    nodes = np.arange(len(candidates))
    best = gains.argmax(axis=1)
    splits = np.empty(len(nodes), SPLIT_DTYPE)
    splits["feature"], splits["bin"] = (
        candidates[nodes, best // NUM_BINS],
        best % NUM_BINS,
    )
    for name, sides in (("counts", counts), ("sums", sums)):
        splits[name] = np.stack([side[nodes, best] for side in sides], axis=1)
    splits["gain"] = gains[nodes, best]
    return splits


def joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Concatenate the arrays serialized in a binary column."""
    return np.frombuffer(b"".join(value.as_buffer() for value in table[name]), dtype)


def find_best_splits(shared: Broadcast, partials: pa.Table) -> pa.Table:
    """Merge one tree's partial histograms and find the best split for each open node."""
    fold = partials["fold"][0].as_py()
    tree_id = partials["tree"][0].as_py()
    candidates = Tree(*shared.value[fold][tree_id]).candidates
    slots = joined(partials, "slots", np.uint32)
    num_slots = candidates.size * NUM_BINS
    counts = np.bincount(slots, joined(partials, "counts", np.uint32), num_slots)
    sums = np.bincount(slots, joined(partials, "sums", np.float64), num_slots)
    splits = find_node_splits(candidates, counts, sums)
    return pa.Table.from_pylist(
        [{"fold": fold, "tree": tree_id, "splits": splits.tobytes()}]
    )


def squared_errors(
    shared: Broadcast,
    num_trees: Sequence[int],
    depths: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of squared errors per block, validation fold, tree count and depth.

    Each forest size is evaluated using the first trees of the forest, truncated to that depth.
    """
    for block in _blocks(batches):
        for fold, trees in _deserialize_forests(shared).items():
            is_validation = block.fold == fold
            cell_ids, row_to_cell = np.unique(
                block.cell[is_validation], return_inverse=True
            )
            labels = block.label[is_validation]
            prediction_sums = {d: np.zeros(len(cell_ids)) for d in depths}
            for tree_count, tree in enumerate(trees, start=1):
                for depth, nodes in enumerate(
                    tree.paths(block.bins, cell_ids, max(depths))
                ):
                    if depth in prediction_sums:
                        counts = np.maximum(pick(tree.counts, nodes), 1)
                        prediction_sums[depth] += pick(tree.sums, nodes) / counts
                for depth in prediction_sums if tree_count in num_trees else ():
                    sse = np.square(
                        labels - pick(prediction_sums[depth], row_to_cell) / tree_count
                    ).sum()
                    keys = {"fold": fold, "num_trees": tree_count, "max_depth": depth}
                    metrics = {"examples": len(labels), "squares": sse}
                    yield pa.RecordBatch.from_pylist([keys | metrics])

"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes assigned to one task.

Multikey quicksort sorts suffixes to a shallow depth, which resolves most ties. Each remaining tied
group is inserted into a blind trie, which tests only the bits where its members differ and so needs
one full comparison per insertion. The operations are vectorised across all groups.
"""

import numpy as np

from airloom.llm.arrays import ByteReader, mark_run_starts, counts_to_offsets

SHALLOW_BYTES = 16
_NO_DIFFERENCE = np.iinfo(np.int64).max


class _Suffixes:
    """Suffixes of a byte array, each truncated to its own length and read as eight-byte symbols."""

    def __init__(self, reader: ByteReader, starts: np.ndarray, lengths: np.ndarray):
        self.reader = reader
        self.starts = starts
        self.lengths = lengths

    def symbols(self, indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        return self.reader.read(
            self.starts[indices] + depth, self.lengths[indices] - depth
        )

    def bits(self, indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self.symbols(indices, positions >> 3).view(np.int64)
            >> (63 - (positions & 7))
        ) & 1

    def first_difference(
        self, indices: np.ndarray, others: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the first differing bit in each pair of equal-length suffixes, from byte ``depth``."""
        diff_bits = np.full(len(indices), _NO_DIFFERENCE)
        pairs = np.arange(len(indices))
        remaining = self.lengths[indices] - depth
        left = self.starts[indices]
        right = self.starts[others]
        while len(pairs):
            read = self.reader.read
            difference = read(left + depth, remaining) ^ read(right + depth, remaining)
            mismatches = np.flatnonzero(difference)
            bits = np.unpackbits(
                difference[mismatches].byteswap().view(np.uint8)
            ).reshape(-1, 64)
            diff_bits[pairs[mismatches]] = 8 * depth + bits.argmax(axis=1)
            depth, remaining = depth + 8, remaining - 8
            if not (is_tied := (difference == 0) & (remaining > 0)).all():
                pairs = pairs[is_tied]
                left = left[is_tied]
                right = right[is_tied]
                remaining = remaining[is_tied]
        return diff_bits


def _multikey_quicksort(
    suffixes: _Suffixes, indices: np.ndarray, ranks: np.ndarray, shallow: int
) -> np.ndarray:
    """Refine ``ranks`` in place to depth ``shallow`` and return the still-tied indices by group."""
    depth = np.zeros(len(indices), np.int64)
    deep_ties = [indices[:0]]
    rng = np.random.default_rng(0)
    while len(indices):
        is_group_start = mark_run_starts(ranks[indices])
        group_starts = np.flatnonzero(is_group_start)
        group = np.cumsum(is_group_start) - 1
        symbols = suffixes.symbols(indices, depth)
        pivot = symbols[
            group_starts + rng.integers(np.diff(group_starts, append=len(indices)))
        ][group]
        side = (symbols >= pivot).astype(np.int8) + (symbols > pivot)
        partition = 3 * group + side
        sizes = np.bincount(partition)
        ranks[indices] += counts_to_offsets(sizes)[partition] - group_starts[group]
        depth += 8 * (side == 1)
        is_tied = (sizes[partition] > 1) & (depth < suffixes.lengths[indices])
        deep_ties.append(indices[is_tied & (depth >= shallow)])
        side[~is_tied | (depth >= shallow)] = -1
        active = np.concatenate(
            [np.flatnonzero(side == side_id) for side_id in range(3)]
        )
        indices, depth = indices[active], depth[active]
    return np.concatenate(deep_ties)


class _BlindTries:
    """One binary blind trie per group. A node stores only the position of the bit it tests.

    The children of node n are stored in links 2n and 2n + 1, and link 2g is the root of group g.
    A link holds a node index or, for a leaf, the bitwise complement of a suffix index.
    """

    def __init__(self, suffixes: _Suffixes, is_group_start: np.ndarray):
        self.suffixes = suffixes
        self.group = np.cumsum(is_group_start) - 1
        self.groups = self.nodes = int(is_group_start.sum())
        self.tested = np.zeros(len(is_group_start), np.int64)
        self.links = np.zeros(2 * len(is_group_start), np.int64)
        self.links[: 2 * self.groups : 2] = ~np.flatnonzero(is_group_start)

    def _descend(self, indices: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each suffix's first link to a leaf or a node testing its stop bit or later."""
        link = 2 * self.group[indices]
        active = np.arange(len(indices))
        while len(active):
            node = self.links[link[active]]
            can_descend = (node >= 0) & (
                self.tested[np.maximum(node, 0)] < stop_bits[active]
            )
            active = active[can_descend]
            node = node[can_descend]
            link[active] = 2 * node + self.suffixes.bits(
                indices[active], self.tested[node]
            )
        return link

    def insert(self, indices: np.ndarray, depth: int) -> np.ndarray:
        """Insert suffixes and return the leaf for every suffix. Equal suffixes share a leaf."""
        suffix_to_leaf = np.arange(len(self.group))
        while len(indices):
            leaves = ~self.links[
                self._descend(indices, np.full(len(indices), _NO_DIFFERENCE))
            ]
            diff_bits = self.suffixes.first_difference(indices, leaves, depth)
            is_equal = diff_bits == _NO_DIFFERENCE
            suffix_to_leaf[indices[is_equal]] = leaves[is_equal]
            indices = indices[~is_equal]
            diff_bits = diff_bits[~is_equal]
            # Only one suffix can split each link per pass; the rest retry on the updated trie.
            links, selected = np.unique(
                self._descend(indices, diff_bits), return_index=True
            )
            nodes = self.nodes + np.arange(len(links))
            side = self.suffixes.bits(indices[selected], diff_bits[selected])
            self.tested[nodes] = diff_bits[selected]
            self.links[2 * nodes + side] = ~indices[selected]
            self.links[2 * nodes + 1 - side] = self.links[links]
            self.links[links] = nodes
            self.nodes += len(links)
            indices = np.delete(indices, selected)
        return suffix_to_leaf

    def leaves_in_order(self) -> np.ndarray:
        frontier = self.links[: 2 * self.groups : 2]
        while (frontier >= 0).any():
            frontier = np.repeat(frontier, 1 + (frontier >= 0))
            internal = np.flatnonzero(frontier >= 0)
            frontier[internal] = self.links[
                2 * frontier[internal] + np.arange(len(internal)) % 2
            ]
        return ~frontier


def rank_suffixes(
    reader: ByteReader,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    shallow: int = SHALLOW_BYTES,
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first ``lengths`` bytes. Ties share a rank.

    All suffixes in a bucket must have the same length. Sorting by rank gives the suffix array.
    """
    order = np.argsort(buckets)
    bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(bucket_starts, sizes)
    bucket_ties = order[np.repeat(sizes > 1, sizes)]
    deep_ties = _multikey_quicksort(
        _Suffixes(reader, starts, lengths), bucket_ties, ranks, shallow
    )

    is_group_start = mark_run_starts(ranks[deep_ties])
    tries = _BlindTries(
        _Suffixes(reader, starts[deep_ties], lengths[deep_ties]), is_group_start
    )
    suffix_to_leaf = tries.insert(np.flatnonzero(~is_group_start), shallow)
    leaves = tries.leaves_in_order()
    group = tries.group[leaves]
    leaf_ranks = np.empty(len(deep_ties), np.int64)
    leaf_ranks[leaves] = (
        np.arange(len(leaves)) - np.flatnonzero(mark_run_starts(group))[group]
    )
    ranks[deep_ties] += leaf_ranks[suffix_to_leaf]
    return ranks

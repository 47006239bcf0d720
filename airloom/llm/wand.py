"""Block-max WAND (Ding and Suel, 2011) for batches of queries with a fixed score threshold."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airloom.llm.arrays import (
    mark_run_starts,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
)

ENTRIES_PER_BLOCK = 8

_SKIPS_PER_POSTING = 4


class BlockMaxIndex:
    """Inverted index with a score upper bound per posting list and per block of entries in it.

    Postings must be sorted by entry. A cursor is then just a posting index, and sorting cursors
    sorts them by entry. A sentinel posting, ``end``, terminates every list.
    """

    def __init__(self, entries: np.ndarray, terms: np.ndarray, scores: np.ndarray):
        self.vocabulary, self._list = np.unique(terms, return_inverse=True)
        self.end = len(entries)
        self._bits = int(entries[-1] + ENTRIES_PER_BLOCK).bit_length()
        sentinel = (1 << self._bits) - 1
        list_ids = np.arange(len(self.vocabulary))
        self._entry = np.append(entries, sentinel)
        self._score = np.append(scores, 0)
        self._postings_up_to = counts_to_offsets(np.bincount(entries))[1:].astype(
            np.int32
        )
        self._list_bound = self._greatest_score(self._list)
        block_keys = self._list << self._bits | entries // ENTRIES_PER_BLOCK
        self._block_bound = self._greatest_score(block_keys)

        keys = np.append(
            self._list << self._bits | entries, list_ids << self._bits | sentinel
        )
        order = np.argsort(keys)
        self._listed = np.minimum(order, self.end)
        self._listed_entry = keys[order] & sentinel
        # Skip pointers divide each list evenly by entry, so that a seek lands close to its target.
        self._skip_counts = counts = _SKIPS_PER_POSTING * np.bincount(self._list)
        self._skip_offsets = counts_to_offsets(counts)
        pointer_list_ids = repeat_indices(counts)
        targets = (concat_ranges(0, counts) << self._bits) // counts[pointer_list_ids]
        self._skips = np.searchsorted(
            keys[order], pointer_list_ids << self._bits | targets
        )
        first_postings = self._seek(list_ids, np.zeros_like(list_ids))
        self._first = np.append(first_postings, self.end).astype(np.int32)

    def _greatest_score(self, group_keys: np.ndarray) -> np.ndarray:
        group_ids = np.unique(group_keys, return_inverse=True)[1]
        max_scores = np.zeros(len(group_keys))
        np.maximum.at(max_scores, group_ids, self._score[:-1])
        return np.append(max_scores[group_ids], 0)

    def _seek(self, list_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each list's first posting at or after its target entry."""
        skip_idx = targets * self._skip_counts.take(list_ids) >> self._bits
        positions = self._skips.take(self._skip_offsets.take(list_ids) + skip_idx)
        pending = np.flatnonzero(self._listed_entry.take(positions) < targets)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._listed_entry[positions[pending]] < targets[pending]]
        return self._listed.take(positions)

    def cursors(self, terms: np.ndarray) -> np.ndarray:
        """Return a cursor at the start of each term's posting list, or ``end`` if not indexed."""
        list_ids = pc.index_in(pa.array(terms), pa.array(self.vocabulary))
        return self._first[list_ids.fill_null(-1).to_numpy()]

    def search(self, cursors: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """Return the query, entry and score of every pair that reaches a positive ``threshold``.

        ``cursors`` has one row per query; duplicate terms count once. In each iteration every query
        selects its pivot, the first entry whose summed list upper bounds reach the threshold. If
        the block upper bounds reach it too, the pivot is scored; otherwise the cursors skip the
        rest of the block.
        """
        cursors = np.sort(np.pad(cursors, ((0, 0), (0, 1)), constant_values=self.end))
        cursors.ravel()[~mark_run_starts(cursors.ravel())] = self.end
        query_ids, results = np.arange(len(cursors)), []
        while len(query_ids) or not results:
            cursors.sort()
            cursors = cursors[
                :, : 1 + (cursors.min(axis=0, initial=self.end) < self.end).sum()
            ]
            meets_threshold = self._list_bound.take(cursors).cumsum(axis=1) >= threshold
            active = np.flatnonzero(meets_threshold[:, -1])
            query_ids = query_ids[active]
            cursors = cursors[active]
            rows = np.arange(len(active))
            pivot = self._entry[cursors[rows, meets_threshold.argmax(axis=1)[active]]]

            num_leading = (cursors >= self._postings_up_to[pivot, None]).argmax(axis=1)
            row_idx = repeat_indices(num_leading)
            cursor_idx = concat_ranges(rows * cursors.shape[1], num_leading)
            list_ids = self._list[cursors.take(cursor_idx)]
            block_end = (pivot // ENTRIES_PER_BLOCK + 1) * ENTRIES_PER_BLOCK
            postings = self._seek(list_ids, block_end[row_idx] - ENTRIES_PER_BLOCK)
            bounds = self._block_bound[postings] * (
                self._entry[postings] < block_end[row_idx]
            )
            is_candidate = np.bincount(row_idx, bounds) >= threshold

            to_score = np.flatnonzero(is_candidate[row_idx])
            postings = self._seek(list_ids[to_score], pivot[row_idx[to_score]])
            term_scores = self._score[postings] * (
                self._entry[postings] == pivot[row_idx[to_score]]
            )
            scores = np.bincount(row_idx[to_score], term_scores, len(rows))
            hits = scores >= threshold
            results.append((query_ids[hits], pivot[hits], scores[hits]))

            skip_to = np.minimum(block_end, self._entry[cursors[rows, num_leading]])
            cursors.put(
                cursor_idx,
                self._seek(
                    list_ids, np.where(is_candidate, pivot + 1, skip_to)[row_idx]
                ),
            )
        return tuple(map(np.concatenate, zip(*results)))

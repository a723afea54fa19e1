"""Suffix sorting with mergesort and polynomial prefix hashes.

Binary search over the hashes finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order, so each comparison takes logarithmic time. The final order is verified against the raw bytes.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortwise.llm.texts import slice_by_weight, run_start_mask

HASH_BASE = 0x9FB21C651E98DF25

# Returns the LCP length in bytes of the suffixes at two positions, capped at a limit.
CommonExtensionFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class SuffixSorter:
    """Sorts suffixes of ``data``, comparing each up to its own maximum depth."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._data = np.append(data, np.uint8(0))
        self._powers = np.cumprod(np.full(len(self._data), base, np.uint64))
        self._prefixes = np.cumulative_sum(
            self._powers[:-1] * data, include_initial=True
        )

    def classes(
        self, starts: np.ndarray, depths: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix order by group and bytes, and a mask of the suffixes that differ from their predecessor.

        If a hash collision produces an incorrect order, falls back to sorting by direct byte comparison.
        """
        group_order = np.argsort(groups)
        is_group_start = run_start_mask(groups[group_order])
        non_first_indices = np.flatnonzero(~is_group_start)
        for lcp_fn in (self._hashed_extension, self._literal_extension):
            order = _mergesort(
                group_order,
                is_group_start,
                lambda a, b: self._compare(lcp_fn, starts, depths, a, b) < 0,
            )
            comparisons = self._compare(
                self._literal_extension,
                starts,
                depths,
                order[non_first_indices - 1],
                order[non_first_indices],
            )
            if not (comparisons > 0).any():
                break
        is_class_start = is_group_start.copy()
        is_class_start[non_first_indices] = comparisons < 0
        return order, is_class_start

    def _compare(
        self,
        lcp_fn: CommonExtensionFn,
        starts: np.ndarray,
        depths: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
    ) -> np.ndarray:
        """Return a negative value where suffix ``a`` sorts before suffix ``b``, and 0 where they are equal."""
        left = starts[a]
        right = starts[b]
        limit = np.minimum(depths[a], depths[b])
        lcp = lcp_fn(left, right, limit)
        next_byte_diff = (
            self._data[left + lcp].astype(np.int64) - self._data[right + lcp]
        )
        return np.where(lcp < limit, next_byte_diff, depths[a] - depths[b])

    def _hashed_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        left_prefix = self._prefixes[left]
        left_power = self._powers[left]
        right_prefix = self._prefixes[right]
        right_power = self._powers[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            # Each hash is scaled by the power at its start position, so cross-multiply to make them comparable.
            left_hash = (
                self._prefixes[left + candidate_lcp] - left_prefix
            ) * right_power
            right_hash = (
                self._prefixes[right + candidate_lcp] - right_prefix
            ) * left_power
            lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
        return lcp

    def _literal_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        width = int(limit.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self._data, (0, width)), width)
        lcp = np.empty(len(left), np.int64)
        for batch in slice_by_weight(np.full(len(left), width), 2**20):
            mismatches = windows[left[batch]] != windows[right[batch]]
            mismatches[:, -1] = True
            lcp[batch] = mismatches.argmax(axis=1)
        return np.minimum(lcp, limit)


def _mergesort(
    items: np.ndarray,
    is_group_start: np.ndarray,
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sort within all groups at once, inserting each right-run item into the left run by binary search."""
    items, indices = items.copy(), np.arange(len(items))
    group_starts = np.flatnonzero(is_group_start)
    group_sizes = np.diff(group_starts, append=len(items))
    offset_in_group = indices - np.repeat(group_starts, group_sizes)
    item_group_size = np.repeat(group_sizes, group_sizes)
    width = 1
    while (indices := indices[item_group_size[indices] > width]).size:
        is_right = offset_in_group[indices] & width != 0
        right_indices = indices[is_right]
        right_items = items[right_indices]
        offset_in_run = offset_in_group[right_indices] % width
        left_run_starts = right_indices - offset_in_run - width
        insert_offsets = np.zeros(len(right_indices), np.int64)
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_offsets += step * ~less_than(
                right_items, items[left_run_starts + insert_offsets + step - 1]
            )
        # Keep insertion points monotonic; otherwise a hash collision could assign two items the same index.
        target_indices = (
            np.maximum.accumulate(left_run_starts + insert_offsets) + offset_in_run
        )
        left_items = items[indices[~is_right]]
        items[indices[np.isin(indices, target_indices, invert=True, kind="table")]] = (
            left_items
        )
        items[target_indices] = right_items
        width *= 2
    return items

"""Link bucketed fingerprints by Hamming distance within a task, without comparing all pairs.

Two optimizations reduce comparisons without losing links. Pairs already in the same connected component are
skipped, which removes most of the work in a dense bucket. Buckets are also split on the bits that vary within
them: by the pigeonhole principle, a pair within distance d must match on at least one of d + 1 bit blocks.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from cohortwise.llm.components import contract_to_stars
from cohortwise.llm.texts import slice_by_weight, concat_ranges, run_start_mask

# A bucket is split only if it has more than this many candidate pairs per member.
_SPLIT_COST = 16
# Compare each fingerprint with this many successors in sorted order first, which connects most of a dense bucket.
_NEIGHBOURS = 2
_PAIR_BATCH_SIZE = 2**17


class Crowds(NamedTuple):
    """Bucket assignments: fingerprint indices (``members``), bucket IDs (``crowds``) and join sides.

    Members on side 0 are self-joined. Members on sides 2 and 3 are joined only with the opposite side.
    """

    members: np.ndarray
    crowds: np.ndarray
    sides: np.ndarray

    def select(self, selector: np.ndarray) -> "Crowds":
        return Crowds(*(column[selector] for column in self))


class HammingLinker:
    """Connect ``fingerprints`` within ``max_distance`` of each other. Those with equal ``labels`` start connected."""

    def __init__(self, fingerprints: np.ndarray, labels: np.ndarray, max_distance: int):
        self._prints = fingerprints.view(np.uint64)
        self._max_distance = max_distance
        self._labels, self._label_of = np.unique(labels, return_inverse=True)
        self._roots = np.arange(len(self._labels))
        self.comparisons = 0

    def connect(self, buckets: Crowds) -> None:
        members, bucket_ids, _ = buckets.select(
            np.lexsort([self._prints[buckets.members], buckets.crowds])
        )
        for step in range(1, _NEIGHBOURS + 1):
            same_bucket = bucket_ids[:-step] == bucket_ids[step:]
            self._compare(members[:-step][same_bucket], members[step:][same_bucket])
        self._settle(buckets)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-root label and its root, the smallest label in its connected component."""
        is_non_root = self._roots != np.arange(len(self._roots))
        return self._labels[is_non_root], self._labels[self._roots[is_non_root]]

    def _settle(self, buckets: Crowds) -> None:
        order, starts, candidate_counts = self._partners(buckets)
        buckets = buckets.select(order)
        bucket_ids = np.cumsum(run_start_mask(buckets.crowds)) - 1
        pair_counts = np.bincount(bucket_ids, candidate_counts)
        hot_rows = np.flatnonzero(
            (pair_counts > _SPLIT_COST * np.bincount(bucket_ids))[bucket_ids]
        )
        splits = self._split(buckets.select(hot_rows)) if len(hot_rows) else []
        split_pair_counts = np.zeros(len(pair_counts))
        for split in splits:
            order, _, split_candidate_counts = self._partners(split)
            split_pair_counts += np.bincount(
                bucket_ids[hot_rows[order]], split_candidate_counts, len(pair_counts)
            )
        should_split = (split_pair_counts < pair_counts)[bucket_ids[hot_rows]]
        candidate_counts[hot_rows[should_split]] = 0
        for batch_slice in slice_by_weight(candidate_counts, _PAIR_BATCH_SIZE):
            candidates = buckets.members[
                concat_ranges(starts[batch_slice], candidate_counts[batch_slice])
            ]
            self._compare(
                np.repeat(buckets.members[batch_slice], candidate_counts[batch_slice]),
                candidates,
            )
        for split in splits if should_split.any() else []:
            self._settle(split.select(should_split))

    def _partners(self, buckets: Crowds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sort order that makes each member's candidates contiguous, and each range's start and length."""
        keys = (4 * buckets.crowds + buckets.sides) << 32 | self._roots[
            self._label_of[buckets.members]
        ]
        order = np.argsort(keys)
        keys = keys[order]
        probe_keys = keys ^ buckets.sides[order] >> 1 << 32
        starts = np.searchsorted(keys, probe_keys, side="right")
        return (
            order,
            starts,
            np.searchsorted(keys, probe_keys | 2**32 - 1, side="right") - starts,
        )

    def _split(self, buckets: Crowds) -> list[Crowds]:
        """Subdivide the buckets by each bit block's value. Bits go to blocks round-robin, most balanced first."""
        fingerprints = self._prints[buckets.members]
        is_start = run_start_mask(buckets.crowds)
        num_blocks = self._max_distance + 1
        starts = np.flatnonzero(is_start)
        bucket_ids = np.cumsum(is_start) - 1
        bit_counts = np.array(
            [np.add.reduceat(fingerprints >> bit & 1, starts) for bit in range(64)],
            np.int64,
        )
        bit_order = np.argsort(
            np.abs(2 * bit_counts - np.bincount(bucket_ids)), axis=0, kind="stable"
        ).astype(np.uint64)
        masks = (
            (np.uint64(1) << bit_order[block::num_blocks]).sum(axis=0)
            for block in range(num_blocks)
        )
        block_codes = (
            pd.factorize(fingerprints & mask[bucket_ids])[0] for mask in masks
        )
        return [
            buckets._replace(crowds=pd.factorize(bucket_ids << 32 | codes)[0])
            for codes in block_codes
        ]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        self.comparisons += len(left)
        matches = np.flatnonzero(
            np.bitwise_count(self._prints[left] ^ self._prints[right])
            <= self._max_distance
        )
        old_roots, new_roots = contract_to_stars(
            *(self._roots[self._label_of[side[matches]]] for side in (left, right))
        )
        if len(old_roots):
            self._roots[old_roots] = new_roots
            self._roots = self._roots[self._roots]

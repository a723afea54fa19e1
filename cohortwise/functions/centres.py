"""K-means centroids, represented as scaled row sums, and the per-task kernels that use them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain
from typing import NamedTuple

import numpy as np

from cohortwise.functions.sums import FeatureSums
from cohortwise.functions.vectors import (
    ROUNDING_TOLERANCE,
    FeatureBlock,
    DenseChunk,
    augment_points,
)

_REPORTS_AT_ONCE = 128
# Minimum row and centroid counts at which it is faster to assign unambiguous rows in float32 first.
_SCREENED_ROWS, _SCREENED_CENTRES = 1000, 48
# Below this magnitude, the products and sums in a distance computation cannot overflow float32.
_SINGLE_RANGE = 1e15
_CENTRES_AT_ONCE = 32
_EXACT_BITS = 53


@dataclass(frozen=True)
class Centroids:
    """Centroids, each defined as its scale times the stored sum for its id. The id -1 - i refers to ``points[i]``.

    This object stays small regardless of the number of features, because only the sums grow with it.
    """

    ids: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    points: np.ndarray | None = None

    @classmethod
    def at_points(cls, points: np.ndarray) -> Centroids:
        return cls(
            -1 - np.arange(len(points)), np.ones(len(points)), points["norm"], points
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, chosen: np.ndarray) -> Centroids:
        return Centroids(
            self.ids[chosen], self.scales[chosen], self.norms[chosen], self.points
        )

    def divided(self, sizes: np.ndarray) -> Centroids:
        sizes = np.where(sizes > 0, sizes, 1)
        return replace(self, scales=self.scales / sizes, norms=self.norms / sizes**2)

    def replacing(self, places: np.ndarray, other: Centroids) -> Centroids:
        """Return a copy with ``other`` at the indices ``places``. Retained centroids must not refer to ``points``."""
        merged = Centroids(
            self.ids.copy(), self.scales.copy(), self.norms.copy(), other.points
        )
        merged.ids[places], merged.scales[places], merged.norms[places] = (
            other.ids,
            other.scales,
            other.norms,
        )
        return merged

    def targets(self, block: FeatureBlock, sums: FeatureSums) -> np.ndarray:
        dense = sums.at(self.ids, block.features) * self.scales[:, None]
        if (is_point := self.ids < 0).any():
            dense[is_point] = block.spread(self.points)[-1 - self.ids[is_point]]
        return augment_points(dense, self.norms)


class ClusterAssignment(NamedTuple):
    """A chunk with its (centroid, row) membership mask and (centroid set, row) minimum squared distances."""

    piece: DenseChunk
    members: np.ndarray
    nearest: np.ndarray


def centroid_set_offsets(ks: np.ndarray) -> np.ndarray:
    """Return the start offset of each set when centroid sets of sizes ``ks`` are concatenated."""
    return np.cumsum(ks) - ks


def _group_sets_by_size(
    ks: np.ndarray,
) -> list[tuple[slice, slice, tuple[int, int, int]]]:
    """Return (set slice, centroid slice, batch shape) for each run of consecutive centroid sets of equal size."""
    offsets = centroid_set_offsets(ks)
    group_starts = np.flatnonzero(np.diff(ks, prepend=0)).tolist()
    return [
        (
            slice(start, end),
            slice(offsets[start], offsets[end - 1] + ks[start]),
            (end - start, ks[start], -1),
        )
        for start, end in zip(group_starts, [*group_starts[1:], len(ks)])
    ]


def assign(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray
) -> Iterator[ClusterAssignment]:
    """Assign each row to its nearest centroid in every centroid set. Ties go to the first centroid.

    ``centres`` must be in the format returned by ``augment_points``.
    """
    offsets = centroid_set_offsets(ks)
    groups = _group_sets_by_size(ks)
    centres = np.asfortranarray(centres)
    for chunk in block.pieces(len(centres)):
        sq_dists = chunk.products(centres)
        tol = chunk.noise
        members = np.empty(sq_dists.shape, bool)
        min_dists = np.empty((len(ks), len(tol)))
        for sets, span, shape in groups:
            sq_dists[span].reshape(shape).min(axis=1, out=min_dists[sets])
            np.less_equal(
                sq_dists[span].reshape(shape),
                min_dists[sets, None] + tol,
                out=members[span].reshape(shape),
            )
        if np.count_nonzero(members) > min_dists.size:
            tied_rows = np.flatnonzero(np.count_nonzero(members, axis=0) > len(ks))
            candidates = members[:, tied_rows]
            prefix_counts = candidates.cumsum(axis=0, dtype=np.int32) - candidates
            members[:, tied_rows] = candidates & (
                prefix_counts == np.repeat(prefix_counts[offsets], ks, axis=0)
            )
        min_dists[min_dists < tol] = 0.0
        yield ClusterAssignment(chunk, members, min_dists)


def compute_cluster_totals(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's feature sums, and its total weight, squared distance and squared norm."""
    totals = np.zeros(centres.shape[::-1])
    if _fits_float32(block, centres):
        block = block.without_copies()
        block = block.taking(_accumulate_unambiguous_rows(block, centres, ks, totals))
    for chunk, members, _ in assign(block, centres, ks):
        totals[chunk.columns] += (
            chunk.extended.T * block.weights[chunk.rows]
        ) @ members.astype(float).T
    totals = np.ascontiguousarray(totals.T)
    sizes = totals[:, -2]
    norms = totals[:, -1]
    costs = np.einsum("cf,cf->c", centres, totals)
    costs[costs < ROUNDING_TOLERANCE * (sizes + norms)] = 0.0
    return totals[:, :-2], np.array([sizes, costs, norms])


def _fits_float32(block: FeatureBlock, centres: np.ndarray) -> bool:
    if (
        len(block.keys) < _SCREENED_ROWS
        or len(centres) < _SCREENED_CENTRES
        or (block.weights % 1).any()
    ):
        return False
    return all(
        max(arr.max(initial=0), -arr.min(initial=0)) < _SINGLE_RANGE
        for arr in (centres, block.numbers)
    )


def _accumulate_unambiguous_rows(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Add the rows whose nearest centroids are unambiguous in float32 to the (feature, centroid) ``totals``.

    Returns the indices of the remaining rows. For a row x at distance d, each rounding error is at most half an
    epsilon times (2|x| + d)^2 <= 6|x|^2 + 3d^2. A row is unambiguous if no second centroid falls within the combined
    error of two such distances, so its assignment matches ``assign``. The sums are still accumulated in float64.
    """
    num_roundings = block.numbers.shape[1] + block.slots.shape[1] + 6
    rel_error = num_roundings * np.finfo(np.float32).eps
    groups = _group_sets_by_size(ks)
    centres_f32 = np.ascontiguousarray(centres.T, np.float32)
    ambiguous_rows = []
    for chunk in block.pieces(1):
        chunk_centres = centres_f32[chunk.columns].T
        rows = chunk.extended.astype(np.float32).T
        members = np.empty((len(centres), rows.shape[1]), bool)
        tol = 6 * rel_error * (1 + rows[-1])
        for _, span, shape in groups:
            sq_dists = (chunk_centres[span] @ rows).reshape(shape)
            threshold = sq_dists.min(axis=1, keepdims=True) * (1 + 3 * rel_error) + tol
            np.less_equal(sq_dists, threshold, out=members[span].reshape(shape))
        is_unambiguous = members.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        ) == len(ks)
        weights = is_unambiguous * block.weights[chunk.rows]
        totals[chunk.columns] += _sum_by_cluster(
            chunk.extended, weights, block.numbers.shape[1], members
        )
        ambiguous_rows.append(chunk.rows.start + np.flatnonzero(~is_unambiguous))
    return np.concatenate(ambiguous_rows)


def _sum_by_cluster(
    augmented: np.ndarray, weights: np.ndarray, numbers: int, members: np.ndarray
) -> np.ndarray:
    """Return the (column, centroid) weighted sums. ``weights`` must be whole numbers.

    The sums of categorical columns are counts, so several are bit-packed into each double.
    """
    numeric_cols = np.r_[:numbers, -2, -1]
    category_cols = np.arange(augmented.shape[1] - numbers - 2)
    bits = int(weights.sum() + 1).bit_length()
    word, slot = np.divmod(category_cols, _EXACT_BITS // bits)
    packing = np.zeros((len(category_cols), word.max(initial=-1) + 1))
    packing[category_cols, word] = 2.0 ** (bits * slot)
    packed = np.hstack(
        [augmented[:, :numbers], augmented[:, -2:], augmented[:, numbers:-2] @ packing]
    )
    packed *= weights[:, None]
    batches = (
        members[start : start + _CENTRES_AT_ONCE]
        for start in range(0, len(members), _CENTRES_AT_ONCE)
    )
    totals = np.vstack(
        [batch.view(np.uint8).astype(float) @ packed for batch in batches]
    ).T
    sums = np.empty((augmented.shape[1], len(members)))
    counts = totals[len(numeric_cols) :].astype(np.int64, order="C")
    sums[numeric_cols], sums[numbers:-2] = totals[: len(numeric_cols)], (
        counts[word] >> bits * slot[:, None]
    ) & (2**bits - 1)
    return sums


class ArgmaxSelector:
    """Tracks the highest-scoring row of a block for each of several independent selections."""

    def __init__(self, block: FeatureBlock):
        self._block = block
        self.claims = -np.inf
        self.rows = 0

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        max_scores = scores.max(axis=-1)
        self.rows = np.where(
            max_scores > self.claims, rows[scores.argmax(axis=-1)], self.rows
        )
        self.claims = np.maximum(max_scores, self.claims)

    def winners(self) -> np.ndarray:
        """Return the selected rows as points, with the score as the only entry in ``notes``."""
        return self._block.points(self.rows, self.claims[..., None])


def find_farthest_rows(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray
) -> ArgmaxSelector:
    """Find the row farthest from its nearest centroid in each centroid set. Ties are broken by row key."""
    selector = ArgmaxSelector(block)
    for chunk, _, min_dists in assign(block, centres, ks):
        rows = chunk.rows.start + np.arange(len(chunk.extended))
        selector.offer(
            rows, min_dists * (1 + 1e-3 * block.draws(chunk.rows, np.zeros(1)))
        )
    return selector


def score_and_sample_candidates(
    block: FeatureBlock, centres: np.ndarray, seeds: int, salts: np.ndarray
) -> tuple[np.ndarray, ArgmaxSelector]:
    """Run one step of greedy k-means++ (Arthur and Vassilvitskii, 2007) for all restarts at once.

    For each restart, ``centres`` holds the ``seeds`` centroids chosen so far followed by the candidates; it is
    empty on the first step. Returns the (restart, candidate) inertias and, for every candidate that may be chosen,
    one sampled row for each of the restart's ``salts``. To sample rows in proportion to squared distance, each
    squared distance is divided by an exponential variate and the row with the largest quotient is selected.
    """
    selector = ArgmaxSelector(block)
    inertias = 0.0
    centres = np.asfortranarray(centres)
    for chunk in block.pieces(len(centres)):
        rows = np.arange(len(chunk.extended))
        weights = block.weights[chunk.rows]
        if len(centres):
            sq_dists = chunk.products(centres).reshape(len(salts), -1, len(rows))
            costs = np.minimum(
                sq_dists[:, seeds:],
                sq_dists[:, :seeds].min(axis=1, keepdims=True, initial=np.inf),
            )
            costs[costs < chunk.noise] = 0.0
            costs *= weights
        else:
            costs = np.tile(weights, (len(salts), 1, 1))
        inertias = inertias + costs.sum(axis=2)
        uniforms = block.draws(chunk.rows, salts)
        if chunk.rows.start:
            # Use the bound -log(u) >= 1 - u to score only the few rows that can still beat a current maximum.
            thresholds = 1 - uniforms
            thresholds *= (1 - ROUNDING_TOLERANCE) * selector.claims.min(axis=1)[
                ..., None
            ]
            rows = np.flatnonzero(
                (costs.max(axis=1, keepdims=True) > thresholds).any(axis=(0, 1))
            )
            costs = costs.take(rows, axis=2)
            uniforms = uniforms.take(rows, axis=2)
        if len(rows):
            selector.offer(
                chunk.rows.start + rows, costs[:, :, None] / -np.log(uniforms[:, None])
            )
    return inertias, selector


class PassSummary(NamedTuple):
    """Partial aggregates from one pass over some blocks. Summaries can be merged in any order."""

    totals: np.ndarray | float = 0.0
    sums: FeatureSums = FeatureSums.zeros()
    winners: np.ndarray | None = None
    drawn: tuple[np.ndarray, ...] = ()

    @classmethod
    def merged(cls, summaries: Iterable[PassSummary]) -> PassSummary:
        """Merge the summaries into one. ``winners`` is set only if it is set on every input."""
        acc = []
        for batch in batched(summaries, _REPORTS_AT_ONCE):
            acc = [cls._merge([*acc, *batch])]
        return acc[0]

    @classmethod
    def _merge(cls, summaries: Sequence[PassSummary]) -> PassSummary:
        if len(summaries) == 1:
            return summaries[0]
        (totals, sums, candidates, samples), winners = zip(*summaries), None
        if all(points is not None for points in candidates):
            candidates = np.stack(candidates)
            winners = np.take_along_axis(
                candidates, candidates["notes"][..., 0].argmax(axis=0)[None], axis=0
            )[0]
        return cls(
            sum(totals),
            FeatureSums.total(sums, sums[0].ids),
            winners,
            tuple(chain.from_iterable(samples)),
        )


def summarize_block(
    block: FeatureBlock, sums: FeatureSums, centres: Centroids, ks: np.ndarray
) -> PassSummary:
    """Summarize a block with ``compute_cluster_totals``.

    A cluster that is empty in this block may be empty overall, so in that case ``winners`` is set from
    ``find_farthest_rows``.
    """
    augmented = centres.targets(block, sums)
    cluster_sums, totals = compute_cluster_totals(block, augmented, ks)
    farthest = (
        None if totals[0].all() else find_farthest_rows(block, augmented, ks).winners()
    )
    return PassSummary(
        totals,
        FeatureSums.of_matrix(np.arange(len(centres)), block.features, cluster_sums),
        farthest,
    )

"""Pass steps for Euclidean k-means with restarts.

MLlib fits one restart of one k at a time, so 20 restarts for 7 values of k would take thousands of scans.
Here every restart is seeded and iterated on all rows, and all unconverged restarts of all k share each pass.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from cohortwise.functions.centres import (
    Centroids,
    PassSummary,
    centroid_set_offsets,
    summarize_block,
    score_and_sample_candidates,
)
from cohortwise.functions.sums import FeatureSums
from cohortwise.functions.vectors import (
    ROUNDING_TOLERANCE,
    FeatureBlock,
    augment_points,
)
from cohortwise.operators.passes import FitResult, PassStep
from cohortwise.operators.silhouette import SilhouetteScoringStep

MAX_K = 8
MAX_ITERATIONS = 300
# Centroids have converged when their total squared shift is at most this times the mean variance.
MOVEMENT_TOLERANCE = 1e-4
# Candidate rows evaluated for each seed after the first; the one that reduces inertia most is selected.
SEED_CANDIDATES = 4
# Inertias within this ratio differ only by rounding error and count as tied; the first one is selected.
INERTIA_TIE_RATIO = 1 + 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Restart and convergence settings for the k-means search."""

    seed: int = 42
    starts: int = 20
    max_iterations: int = MAX_ITERATIONS
    # A restart has converged when updating its centroids reduces its inertia by less than this fraction.
    least_gain: float = 1e-4
    # The best restart for each k continues until it meets this tighter tolerance.
    least_leading_gain: float = 1e-5

    def most_centres(self, k: int | None) -> int:
        return self.starts * (k or sum(range(2, MAX_K + 1)))

    def lots(self, num_seeds: int, target_seeds: int) -> np.ndarray:
        """Return random values per (restart, candidate) for sampling rows once ``num_seeds`` seeds are chosen."""
        shape = (
            self.starts,
            0 if num_seeds == target_seeds else SEED_CANDIDATES if num_seeds else 1,
        )
        return np.random.default_rng([self.seed, num_seeds]).integers(2**62, size=shape)

    def begin(self, k: int | None, num_rows: int, num_features: int) -> PassStep:
        """Start fitting ``k`` centroids. If ``k`` is None, fit every candidate k and select by silhouette score.

        A cohort with fewer than k distinct vectors gets fewer centroids.
        """
        return _SeedingStep(
            self, np.array([k] if k else candidate_ks(num_rows)), comparing=k is None
        )


def candidate_ks(num_rows: int) -> range:
    """Return the values of k to compare. The silhouette score requires fewer clusters than rows."""
    return range(2, min(MAX_K, num_rows - 1) + 1)


def argmin_with_tolerance(inertias: np.ndarray) -> np.ndarray:
    """Return the index of each row's first minimum, treating values within rounding error as equal."""
    return (inertias <= inertias.min(axis=1, keepdims=True) * INERTIA_TIE_RATIO).argmax(
        axis=1
    )


def _compute_inertia_reductions(summary: PassSummary, means: Centroids) -> np.ndarray:
    """Return the reduction in inertia from moving each centroid to the mean of its cluster."""
    sizes, costs, norms = summary.totals
    reductions = costs - (norms - sizes * means.norms)
    return np.where(reductions > ROUNDING_TOLERANCE * (sizes + norms), reductions, 0.0)


@dataclass(frozen=True)
class _SeedingStep:
    """Greedy k-means++, with one pass per seed shared by all restarts. Each k uses a restart's first k seeds."""

    search: SearchConfig
    ks: np.ndarray
    comparing: bool
    seeds: np.ndarray | None = None
    candidates: np.ndarray | None = None
    needs = np.empty(0, np.int64)

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary:
        pass_index = 0 if self.seeds is None else self.seeds.shape[1] + 1
        targets = np.empty(0)
        if pass_index:
            points = np.hstack([self.seeds, self.candidates]).ravel()
            targets = augment_points(block.spread(points), points["norm"])
        inertias, sampler = score_and_sample_candidates(
            block, targets, pass_index - 1, self.search.lots(pass_index, self.ks.max())
        )
        return PassSummary(inertias, winners=sampler.winners())

    def advance(self, summary: PassSummary, cluster_sums: Centroids) -> PassStep:
        if self.seeds is None:
            return replace(
                self, seeds=summary.winners[:, 0, :0], candidates=summary.winners[:, 0]
            )
        restarts = np.arange(self.search.starts)
        best_indices = argmin_with_tolerance(summary.totals)
        seeds = np.hstack([self.seeds, self.candidates[restarts, best_indices, None]])
        if seeds.shape[1] < self.ks.max():
            return replace(
                self, seeds=seeds, candidates=summary.winners[restarts, best_indices]
            )
        seed_indices = np.arange(seeds.size).reshape(seeds.shape)
        centroids = Centroids.at_points(seeds.ravel())[
            np.concatenate([seed_indices[:, :k].ravel() for k in self.ks])
        ]
        ks = np.repeat(self.ks, len(restarts))
        is_active = np.ones(len(ks), bool)
        is_nonempty = np.ones(len(centroids), bool)
        return _LloydStep(
            self.search,
            self.comparing,
            ks,
            centroids,
            is_nonempty,
            np.zeros(len(ks)),
            is_active,
        )


@dataclass(frozen=True)
class _LloydStep:
    """One iteration of Lloyd's algorithm. Restarts are ordered by k, with their centroids in the same order."""

    search: SearchConfig
    comparing: bool
    ks: np.ndarray
    centres: Centroids
    occupied: np.ndarray
    # Infinite for a restart that has converged and is not the best for its k.
    inertias: np.ndarray
    moving: np.ndarray
    iterations: int = 0

    @property
    def needs(self) -> np.ndarray:
        return self.centres.ids[np.repeat(np.isfinite(self.inertias), self.ks)]

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary:
        return summarize_block(
            block,
            sums,
            self.centres[np.repeat(self.moving, self.ks)],
            self.ks[self.moving],
        )

    def advance(
        self, summary: PassSummary, cluster_sums: Centroids
    ) -> PassStep | FitResult:
        config, (sizes, costs, _) = self.search, summary.totals
        update_mask = np.repeat(self.moving, self.ks)
        offsets = centroid_set_offsets(self.ks[self.moving])
        means = cluster_sums.divided(sizes)
        centroids = self.centres.replacing(update_mask, means)
        is_nonempty = self.occupied.copy()
        inertias = self.inertias.copy()
        reductions = np.zeros(len(self.ks))
        is_nonempty[update_mask] = sizes > 0
        inertias[self.moving], reductions[self.moving] = np.add.reduceat(
            [costs, _compute_inertia_reductions(summary, means)], offsets, axis=1
        )

        is_best = (
            np.arange(config.starts)
            == argmin_with_tolerance(inertias.reshape(-1, config.starts))[:, None]
        ).ravel()
        has_empty_cluster = (
            self.moving
            & (inertias > 0)
            & ~np.logical_and.reduceat(is_nonempty, centroid_set_offsets(self.ks))
        )
        is_active = has_empty_cluster | (
            reductions
            > np.where(is_best, config.least_leading_gain, config.least_gain) * inertias
        )
        if not is_active.any() or self.iterations + 1 == config.max_iterations:
            best_centroids = centroids[np.repeat(is_best, self.ks) & is_nonempty]
            cluster_counts = np.add.reduceat(
                is_nonempty, centroid_set_offsets(self.ks), dtype=int
            )[is_best]
            return (
                SilhouetteScoringStep(best_centroids, cluster_counts, self.ks[is_best])
                if self.comparing
                else FitResult(best_centroids)
            )

        if has_empty_cluster.any():
            # Reseed one empty cluster per restart at the row farthest from the other centroids.
            empty_indices = np.flatnonzero(~is_nonempty)
            reseed_indices = empty_indices[
                np.searchsorted(
                    empty_indices, centroid_set_offsets(self.ks)[has_empty_cluster]
                )
            ]
            centroids = centroids.replacing(
                reseed_indices,
                Centroids.at_points(summary.winners[has_empty_cluster[self.moving]]),
            )
        inertias[~(is_active | is_best)] = np.inf
        return _LloydStep(
            config,
            self.comparing,
            self.ks,
            centroids,
            is_nonempty,
            inertias,
            is_active,
            self.iterations + 1,
        )


@dataclass(frozen=True)
class RefinementStep:
    """Lloyd's algorithm from given centroids, run until convergence or for ``allowed`` iterations.

    An empty cluster keeps its centroid. The fit result reports ``iterations`` and ``at_rest`` (converged).
    """

    centres: Centroids
    allowed: int
    size: int
    width: int
    iterations: int = 0

    @property
    def needs(self) -> np.ndarray:
        return self.centres.ids

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary:
        # Every row is also assigned to a second, single-centroid set, which gives the cohort's variance.
        k = len(self.centres)
        return summarize_block(
            block, sums, self.centres[np.arange(k + 1) % k], np.array([k, 1])
        )

    def advance(
        self, summary: PassSummary, cluster_sums: Centroids
    ) -> PassStep | FitResult:
        sizes, _, norms = summary.totals
        means = cluster_sums.divided(sizes)
        nonempty_indices = np.flatnonzero(sizes[:-1])
        squared_shift = (
            _compute_inertia_reductions(summary, means)[nonempty_indices]
            / sizes[nonempty_indices]
        ).sum()
        variance = max(norms[-1] / self.size - means.norms[-1], 0.0) / max(
            self.width, 1
        )
        next_step = replace(
            self,
            centres=self.centres.replacing(nonempty_indices, means[nonempty_indices]),
            iterations=self.iterations + 1,
        )
        converged = bool(squared_shift <= MOVEMENT_TOLERANCE * variance)
        if converged or next_step.iterations == self.allowed:
            return FitResult(
                next_step.centres,
                {"iterations": next_step.iterations, "at_rest": converged},
            )
        return next_step

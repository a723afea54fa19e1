"""Estimate the mean Euclidean silhouette (Rousseeuw, 1987) of k-means clusterings in linear time.

MLlib's evaluator uses squared distances, which give different scores and can favour a different k.
Here, one pass approximates every row's score from root mean squared distances, derived from each
cluster's mean and scatter. The next scores a sample of anchor rows exactly, against all rows, and
their mean error corrects the approximate mean. Batches of anchors are added until the correction's
standard error is within tolerance. In a small cohort every row is an anchor, and the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from cohortwise.functions.centres import (
    Centroids,
    PassSummary,
    assign,
    centroid_set_offsets,
    summarize_block,
)
from cohortwise.functions.sums import FeatureSums
from cohortwise.functions.vectors import FeatureBlock, augment_points
from cohortwise.operators.passes import FitResult, PassStep

# Target anchor counts for the first batch: the total and the minimum per cluster.
ANCHORS, ANCHORS_PER_CLUSTER = 512, 64
# Maximum size of later batches as a multiple of the first, which bounds the data held per pass.
MAX_BATCH_SIZE = 8
ANCHOR_SEED = 7
# One fifth of the estimates' error tolerances: 0.01 overall and 0.02 per cluster.
OVERALL_STANDARD_ERROR = 0.002
CLUSTER_STANDARD_ERROR = 0.004
_ANCHOR_STEP = 256

SCORES_SCHEMA = (
    "k int, occupied int, inertia double, silhouette_score double, chosen boolean"
)


def sum_distances_to_members(
    block: FeatureBlock, centres: np.ndarray, ks: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Sum Euclidean distances from each anchor to each centre's members in the block, as a (centre, anchor) array."""
    totals = np.zeros((len(centres), len(anchors)))
    anchors = np.asfortranarray(anchors)
    for chunk, membership, _ in assign(block, centres, ks):
        weights = membership.astype(float)
        for start in range(0, len(anchors), _ANCHOR_STEP):
            anchor_slice = slice(start, start + _ANCHOR_STEP)
            squared_distances = chunk.distances(anchors[anchor_slice])
            totals[:, anchor_slice] += (
                weights @ np.sqrt(squared_distances, out=squared_distances).T
            )
    return totals


@dataclass(frozen=True)
class SilhouetteScoringStep:
    """Scores centre sets of sizes ``counts``, identified by ``ks``, and keeps the best set's non-empty clusters.

    The result's metrics hold a ``SCORES_SCHEMA`` record per set under ``scores``, and under ``clusters`` the index,
    size and silhouette of each non-empty cluster in the last set. An undefined silhouette is null.
    """

    centres: Centroids
    counts: np.ndarray
    ks: np.ndarray

    @property
    def needs(self) -> np.ndarray:
        return self.centres.ids

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary:
        return summarize_block(block, sums, self.centres, self.counts)

    def advance(self, summary: PassSummary, new_centres: Centroids) -> PassStep:
        is_occupied = summary.totals[0] > 0
        sizes, _, norms = summary.totals[:, is_occupied]
        means = new_centres[is_occupied].divided(sizes)
        counts = np.add.reduceat(
            is_occupied, centroid_set_offsets(self.counts), dtype=int
        )
        scatters = np.maximum(norms - sizes * means.norms, 0.0)
        last_set_indices = np.flatnonzero(is_occupied[-self.counts[-1] :])
        return _AnchorSamplingStep(
            _OccupiedClusters(
                self.ks,
                counts,
                self.centres[is_occupied],
                means,
                sizes,
                scatters,
                last_set_indices,
            )
        )


@dataclass(frozen=True)
class _OccupiedClusters:
    """The non-empty clusters of all centre sets. The last set's clusters are the strata for anchor sampling."""

    ks: np.ndarray
    counts: np.ndarray
    centres: Centroids
    means: Centroids
    sizes: np.ndarray
    scatters: np.ndarray
    last_places: np.ndarray

    @property
    def strata(self) -> slice:
        return slice(-self.counts[-1], None)

    def partners(self, membership: np.ndarray) -> np.ndarray:
        """Return a (cluster, row) array of cluster sizes excluding the row itself, with a minimum of 1."""
        return np.maximum(self.sizes[:, None] - membership, 1)

    def scores(self, mean_distances: np.ndarray, membership: np.ndarray) -> np.ndarray:
        """Compute (set, row) silhouette scores from (cluster, row) mean distances."""
        offsets = centroid_set_offsets(self.counts)
        intra_distance = np.add.reduceat(mean_distances * membership, offsets)
        nearest_distance = np.minimum.reduceat(
            np.where(membership, np.inf, mean_distances), offsets
        )
        max_distance = np.maximum(intra_distance, nearest_distance)
        is_defined = np.logical_or.reduceat(
            membership & (self.sizes[:, None] > 1), offsets
        ) & (max_distance > 0)
        return np.divide(
            nearest_distance - intra_distance,
            max_distance,
            out=np.zeros_like(intra_distance),
            where=is_defined & np.isfinite(max_distance),
        )

    def outcome(self, stratum_scores: np.ndarray) -> FitResult:
        sizes = self.sizes[self.strata]
        offsets = centroid_set_offsets(self.counts)
        is_defined = (self.counts >= 2) & (self.counts < sizes.sum())
        # Round so that identical clusterings tie exactly, regardless of summation order.
        overall_scores = (stratum_scores @ sizes / sizes.sum()).round(9)
        is_best = (
            np.arange(len(self.ks))
            == np.where(is_defined, overall_scores, -np.inf).argmax()
        )
        scores = {
            "k": self.ks,
            "occupied": self.counts,
            "inertia": np.add.reduceat(self.scatters, offsets),
            "silhouette_score": np.where(is_defined, overall_scores, None),
            "chosen": is_best,
        }
        last_set_columns = (
            self.last_places,
            sizes.astype(int),
            np.where(is_defined[-1], stratum_scores[-1].round(9), None),
        )
        metrics = {
            "scores": [
                dict(zip(scores, row))
                for row in zip(*(column.tolist() for column in scores.values()))
            ],
            "clusters": list(zip(*(column.tolist() for column in last_set_columns))),
        }
        return FitResult(self.centres[np.repeat(is_best, self.counts)], metrics)


@dataclass(frozen=True)
class _AnchorSamplingStep:
    """Sums the approximate scores per stratum and samples one batch of anchors."""

    clusters: _OccupiedClusters
    # The batch samples rows whose scaled random value falls in this range, in units of the first batch.
    batch: tuple[int, int] = (0, 1)
    # Per set and stratum: the count, sum of errors and sum of squared errors of previous anchors.
    moments: np.ndarray | float = 0.0

    @property
    def needs(self) -> np.ndarray:
        return np.append(self.clusters.centres.ids, self.clusters.means.ids)

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary:
        clusters = self.clusters
        means = clusters.means.targets(block, sums)
        approx_score_sums = 0.0
        anchor_rows = []
        anchor_metadata = []
        anchors_per_stratum = max(ANCHORS_PER_CLUSTER, ANCHORS / clusters.counts[-1])
        for chunk, membership, _ in assign(
            block, clusters.centres.targets(block, sums), clusters.counts
        ):
            squared_distance_sums = chunk.distances(means) * clusters.sizes[:, None]
            squared_distance_sums += clusters.scatters[:, None]
            approx_scores = clusters.scores(
                np.sqrt(squared_distance_sums / clusters.partners(membership)),
                membership,
            )
            approx_score_sums = (
                approx_score_sums + approx_scores @ membership[clusters.strata].T
            )
            stratum_sizes = (
                clusters.sizes[clusters.strata] @ membership[clusters.strata]
            )
            sampling_keys = (
                block.draws(chunk.rows, np.array(ANCHOR_SEED))
                * stratum_sizes
                / anchors_per_stratum
            )
            sampled_indices = np.flatnonzero(
                (sampling_keys >= self.batch[0]) & (sampling_keys < self.batch[1])
            )
            anchor_rows.append(chunk.rows.start + sampled_indices)
            anchor_metadata.append(
                np.vstack(
                    [approx_scores[:, sampled_indices], membership[:, sampled_indices]]
                ).T
            )
        anchors = block.points(
            np.concatenate(anchor_rows), np.concatenate(anchor_metadata)
        )
        return PassSummary(approx_score_sums, drawn=(anchors,) if len(anchors) else ())

    def advance(self, summary: PassSummary, new_centres: Centroids) -> PassStep:
        return _ScoreCorrectionStep(self, summary.totals, np.concatenate(summary.drawn))


@dataclass(frozen=True)
class _ScoreCorrectionStep:
    """Sums the distances from a batch of anchors to each cluster's members to correct the approximate scores."""

    drawing: _AnchorSamplingStep
    rough_sums: np.ndarray
    anchors: np.ndarray

    @property
    def needs(self) -> np.ndarray:
        return self.drawing.needs

    def visit(self, block: FeatureBlock, sums: FeatureSums) -> PassSummary:
        clusters = self.drawing.clusters
        anchors = augment_points(block.spread(self.anchors), self.anchors["norm"])
        return PassSummary(
            sum_distances_to_members(
                block, clusters.centres.targets(block, sums), clusters.counts, anchors
            )
        )

    def advance(
        self, summary: PassSummary, new_centres: Centroids
    ) -> PassStep | FitResult:
        clusters, (_, batch_end) = self.drawing.clusters, self.drawing.batch
        approx_scores, membership = np.split(
            self.anchors["notes"].T, [len(clusters.ks)]
        )
        errors = (
            clusters.scores(
                summary.totals / clusters.partners(membership), membership > 0
            )
            - approx_scores
        )
        moments = (
            self.drawing.moments
            + errors ** np.arange(3)[:, None, None] @ membership[clusters.strata].T
        )
        (anchor_counts, error_sums, squared_error_sums), sizes = (
            moments,
            clusters.sizes[clusters.strata],
        )
        variances = (
            (squared_error_sums / anchor_counts - (error_sums / anchor_counts) ** 2)
            / anchor_counts
            * (1 - anchor_counts / sizes)
        )
        overall_variances = variances @ (sizes / sizes.sum()) ** 2
        if (
            overall_variances.max() > OVERALL_STANDARD_ERROR**2
            or variances[-1].max() > CLUSTER_STANDARD_ERROR**2
        ):
            return replace(
                self.drawing,
                batch=(batch_end, batch_end + min(3 * batch_end, MAX_BATCH_SIZE)),
                moments=moments,
            )
        return clusters.outcome(
            (self.rough_sums / sizes + error_sums / anchor_counts).clip(-1, 1)
        )

"""Tests that the k-means optimizations for large blocks match brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.functions import centres
from cohortwise.functions.lists import matrix_to_list_array
from cohortwise.functions.vectors import FeatureBlock, augment_points
from tests import brute_force


def make_block(num_rows: int, copies: int = 1) -> FeatureBlock:
    rng = np.random.default_rng(1)
    numbers, texts = rng.normal(size=(num_rows, 3)), rng.integers(
        [2, 30, 9, 9, 9], size=(num_rows, 5)
    ).astype(str)
    numbers, texts = (
        matrix_to_list_array(np.tile(matrix, (copies, 1)))
        for matrix in (numbers, texts)
    )
    keys = np.arange(num_rows * copies)
    return FeatureBlock.of(
        pa.table(
            {
                "key": keys,
                "weight": np.ones(len(keys)),
                "numbers": numbers,
                "texts": texts,
            }
        )
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_only_near_ties_fall_back_to_double_precision(monkeypatch, copies):
    block = make_block(2_500, copies)
    ks = np.repeat([2, 5], 10)
    points = block.extended(slice(None))[:, :-2]
    rng = np.random.default_rng(2)
    centroids = points[rng.integers(len(points), size=(ks.sum(), 4))].mean(axis=1)
    # The first row is closer to the second centroid, by a margin too small for single precision.
    offset = rng.normal(size=points.shape[1])
    centroids[:2] = points[0] + offset * (1 + 1e-9), points[0] - offset
    original_assign = centres.assign
    fallback_counts = []
    monkeypatch.setattr(
        centres,
        "assign",
        lambda subset, *args: fallback_counts.append(len(subset.keys))
        or original_assign(subset, *args),
    )

    sums, (sizes, costs, _) = centres.compute_cluster_totals(
        block, augment_points(centroids), ks
    )
    assert 0 < sum(fallback_counts) < 250
    for start, k in zip(centres.centroid_set_offsets(ks), ks):
        sq_distances = brute_force.squared_distances(
            points, centroids[start : start + k]
        )
        membership = sq_distances.argmin(axis=1) == np.arange(k)[:, None]
        assert sizes[start : start + k].tolist() == membership.sum(axis=1).tolist()
        assert sums[start : start + k] == pytest.approx(membership @ points, abs=1e-9)
        assert costs[start : start + k] == pytest.approx(
            membership @ sq_distances.min(axis=1), rel=1e-11
        )


def test_chunked_candidate_sampling_matches_unchunked_sampling():
    block = make_block(6_000)
    draw_ids = np.arange(8).reshape(2, 4)
    points = block.extended(slice(None))[:, :-2]
    selected_rows = np.arange(10).reshape(2, 5) * 500
    assert (
        max(len(chunk.columns) for chunk in block.pieces(1)) < len(block.features) - 15
    )
    inertias, samples = centres.score_and_sample_candidates(
        block, augment_points(points[selected_rows.ravel()]), 1, draw_ids
    )
    for start, (seed, *candidates) in enumerate(selected_rows):
        for candidate_idx, candidate in enumerate(candidates):
            weights = brute_force.squared_distances(
                points, points[[seed, candidate]]
            ).min(axis=1)
            expected_rows = (
                weights / -np.log(block.draws(slice(None), draw_ids[start]))
            ).argmax(axis=1)
            assert samples.rows[start, candidate_idx].tolist() == expected_rows.tolist()
            assert inertias[start, candidate_idx] == pytest.approx(weights.sum())

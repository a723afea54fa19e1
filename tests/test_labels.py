"""Tests that unrolled and loop-based nearest-centroid assignment match brute-force distances."""

import numpy as np
import pytest

from cohortwise.operators import labels
from cohortwise.workspace import create_local_df
from tests import brute_force

VECTORS_SCHEMA = "cohort string, key bigint, numbers array<double>, texts array<string>"
CENTRES_SCHEMA = "cohort string, cluster int, source int, category string, value double"
# cohort -> (number of numeric columns, cardinality of each text column, number of centroids)
SHAPES = {
    "mixed": (3, [2, 3], 3),
    "numbers": (1, [], 2),
    "wide texts": (0, [2, 6, 1], 3),
    "blank": (0, [], 1),
}


@pytest.mark.parametrize(
    "written_terms", [labels.WRITTEN_TERMS, -1], ids=["written", "looped"]
)
def test_assigns_nearest_centroids_for_different_cohort_shapes(
    spark, monkeypatch, written_terms
):
    monkeypatch.setattr(labels, "WRITTEN_TERMS", written_terms)
    monkeypatch.setattr(labels, "INLINE_CATEGORIES", 3)
    rng = np.random.default_rng(1)
    vectors = []
    centroid_entries = []
    expected = {}
    for cohort, (num_numeric, cardinalities, k) in SHAPES.items():
        categories = [
            (source, str(category))
            for source, size in enumerate(cardinalities)
            for category in range(size)
        ]
        features = [(source, None) for source in range(num_numeric)] + categories
        centroids = rng.random((k, len(features))) * (
            rng.random((k, len(features))) > 0.2
        )
        # No centroid has an entry for the third numeric column, but it must still contribute to the distances.
        centroids[:, 2:num_numeric] = 0
        centroid_entries += [(cohort, cluster, -1, None, 0.0) for cluster in range(k)]
        centroid_entries += [
            (cohort, idx[0], *features[idx[1]], value)
            for idx, value in np.ndenumerate(centroids)
            if value
        ]
        for key in range(20):
            numbers, texts = rng.normal(size=num_numeric).tolist(), [
                str(rng.integers(size)) for size in cardinalities
            ]
            point = numbers + [
                float(texts[source] == category) for source, category in categories
            ]
            vectors.append((cohort, key, numbers, texts))
            (expected[cohort, key],) = brute_force.squared_distances(
                np.array([point]), centroids
            )

    assigned_df = labels.assign_nearest_centres(
        create_local_df(spark, vectors, VECTORS_SCHEMA),
        create_local_df(spark, centroid_entries, CENTRES_SCHEMA),
        3,
    )
    assert assigned_df.columns == [
        "cohort",
        "key",
        "numbers",
        "texts",
        "cluster",
        "squared_distance",
    ]
    assert len(rows := assigned_df.collect()) == len(expected)
    for row in rows:
        sq_distances = expected[row.cohort, row.key]
        assert (row.cluster, row.squared_distance) == pytest.approx(
            (sq_distances.argmin(), sq_distances.min())
        )

"""Tests for the partial sums and peak memory usage of an exact silhouette tile."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.functions.lists import matrix_to_list_array
from cohortwise.operators import exact_silhouette


def test_reduces_multi_batch_tile_without_copying(monkeypatch):
    monkeypatch.setattr(exact_silhouette, "_DISTANCES_AT_ONCE", 2**14)
    ids = np.arange(1_200)
    points = np.random.default_rng(1).normal(size=(1_200, 1_000))
    points[1] = points[0]
    columns = {
        "point": matrix_to_list_array(points),
        "point_id": ids,
        "group_id": ids % 3,
        "weight": np.ones_like(ids),
    }
    columns |= {
        "members": np.full_like(ids, 400),
        "is_whole": ids < 0,
        "block": ids % 2,
        "partner": 1 - ids % 2,
    }
    tile = pa.Table.from_batches(pa.table(columns).to_batches(500))

    tracemalloc.start()
    try:
        partial_sums = exact_silhouette._reduce_tile(tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < points.nbytes
    totals = partial_sums.to_pandas().groupby(["point_id", "group_id"])["part"].sum()
    for point_id, group_id in [(0, 0), (0, 1), (1, 0), (1_199, 2)]:
        distances = np.linalg.norm(
            points[(ids % 3 == group_id) & (ids % 2 != point_id % 2)]
            - points[point_id],
            axis=1,
        )
        assert totals[point_id, group_id] == pytest.approx(
            distances.sum() / (400 - (point_id % 3 == group_id)), rel=1e-12
        )

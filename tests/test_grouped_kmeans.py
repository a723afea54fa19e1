"""Tests for fitting k-means to many cohorts at once: brute-force parity, edge cases and query plans."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cohortwise import limits
from cohortwise.functions.sql import extend
from cohortwise.functions.vectors import FeatureBlock
from cohortwise.operators import cohort_blocks, grouped_kmeans, segmentation
from cohortwise.operators.cohort_blocks import (
    CohortBlocks,
    collect_cohort_features,
    pack_blocks,
)
from cohortwise.operators.kmeans import SearchConfig
from cohortwise.operators.segmentation import segment_groups
from cohortwise.workspace import create_local_df
from tests import brute_force
from tests.support import assert_same_rows

RECORDS_SCHEMA = (
    "school string, student_id bigint, numbers array<double>, texts array<string>"
)
FEATURES_SCHEMA = "cohort string, is_text boolean, source int, category string"
RUNS_SCHEMA = "cohort string, parts int, k int, start int, sizes array<double>, sums array<array<double>>, inertia double"


def make_vectors_and_cohorts(
    spark, points_by_cohort: dict[str, np.ndarray]
) -> tuple[DataFrame, DataFrame]:
    rows = [
        (name, key, len(points), point)
        for name, points in points_by_cohort.items()
        for key, point in enumerate(points.tolist())
    ]
    vectors = create_local_df(
        spark, rows, "cohort string, key bigint, size bigint, numbers array<double>"
    )
    cohort_sizes = create_local_df(
        spark,
        zip(points_by_cohort, map(len, points_by_cohort.values())),
        "cohort string, size bigint",
    )
    features = create_local_df(
        spark, product(points_by_cohort, [False], range(2), [None]), FEATURES_SCHEMA
    )
    return extend(
        vectors, weight="1D", texts="CAST(array() AS array<string>)"
    ), collect_cohort_features(cohort_sizes, features)


def select_reference_seeds(
    points: np.ndarray, num_seeds: int, config: SearchConfig, start: int
) -> np.ndarray:
    """Select greedy k-means++ seeds for one start, using the same random draws as the code under test."""
    block = FeatureBlock(np.arange(len(points)), None, None, None, [])
    seeds = []
    for step in range(num_seeds):
        weights = (
            brute_force.squared_distances(points, points[seeds]).min(axis=1)
            if seeds
            else 1
        )
        candidates = (
            weights
            / -np.log(block.draws(slice(None), config.lots(step, num_seeds)[start]))
        ).argmax(axis=1)
        inertias = [
            brute_force.squared_distances(points, points[[*seeds, row]])
            .min(axis=1)
            .sum()
            for row in candidates
        ]
        seeds.append(candidates[np.argmin(np.round(inertias, 9))])
    return points[seeds]


def test_seeds_match_reference_and_converged_runs_are_pruned_immediately(
    spark, set_limit
):
    set_limit(limits.BLOCK_ROWS, 40)
    rng = np.random.default_rng(3)
    config = SearchConfig(starts=4)
    points_by_cohort = {
        str(size): rng.normal(size=(size, 2)) for size in (*range(8, 20), 100)
    }
    vectors, cohorts = make_vectors_and_cohorts(spark, points_by_cohort)
    with CohortBlocks.holding(pack_blocks(vectors, cohorts)) as blocks:
        initial_runs = blocks.send(
            grouped_kmeans._init_centres(blocks, cohorts, 3, config).selectExpr(
                "*", "array(2, 3) AS ks"
            )
        )
        updated_runs = grouped_kmeans._run_lloyd_iteration(
            blocks, grouped_kmeans._run_lloyd_iteration(blocks, initial_runs)
        )
        remaining_runs = grouped_kmeans._prune_runs(updated_runs, config).collect()

    expected = {}
    for (name, points), k in product(points_by_cohort.items(), (2, 3)):
        runs = []
        for start in range(config.starts):
            centroids = select_reference_seeds(points, 3, config, start)[:k]
            for _ in range(2):
                sq_distances = brute_force.squared_distances(points, centroids)
                centroids = brute_force.cluster_means(
                    points, labels := sq_distances.argmin(axis=1)
                )
            runs.append(
                (
                    round(sq_distances.min(axis=1).sum(), 9),
                    start,
                    ((points - centroids[labels]) ** 2).sum(),
                )
            )
        for inertia, start, updated_inertia in runs:
            if (
                start == min(runs)[1]
                or inertia - updated_inertia > config.least_gain * inertia
            ):
                expected |= {
                    (name, part, k, start): inertia
                    for part in range(-(-len(points) // 40))
                }
    assert {
        (run.cohort, run.part, run.k, run.start): run.inertia for run in remaining_runs
    } == pytest.approx(expected)
    assert len(remaining_runs) < 0.75 * blocks.count * 2 * config.starts


def test_lloyd_iterations_match_brute_force_without_shuffling_blocks(
    spark, set_limit, monkeypatch
):
    set_limit(limits.BLOCK_ROWS, 20)
    monkeypatch.setattr(cohort_blocks, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    points_by_cohort = {
        "hot": rng.normal(size=(400, 2)),
        "small": rng.normal(size=(9, 2)),
    }
    # The third cluster is empty, so its centroid must be relocated to the point farthest from the other two.
    initial_centroids = {
        name: np.vstack([points[:2], [99, 99]])
        for name, points in points_by_cohort.items()
    }
    runs = [
        (
            name,
            -(-len(points_by_cohort[name]) // 20),
            3,
            0,
            [1] * 3,
            seeds.tolist(),
            np.inf,
        )
        for name, seeds in initial_centroids.items()
    ]
    runs = create_local_df(spark, runs, RUNS_SCHEMA).selectExpr(
        "*", f"CAST(NULL AS {grouped_kmeans._CLAIM}) AS farthest"
    )

    with CohortBlocks.holding(
        pack_blocks(*make_vectors_and_cohorts(spark, points_by_cohort))
    ) as blocks:
        first_iteration = grouped_kmeans._prune_runs(
            grouped_kmeans._run_lloyd_iteration(blocks, blocks.send(runs)),
            SearchConfig(),
        )
        second_iteration = grouped_kmeans._run_lloyd_iteration(blocks, first_iteration)
        first_inertias = dict(first_iteration.select("cohort", "inertia").collect())
        run_replicas = second_iteration.collect()
        plan = second_iteration._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in "".join(
        line for line in plan.splitlines() if "start#" not in line
    )
    assert len(run_replicas) == 21
    for run in run_replicas:
        points, centroids = (
            points_by_cohort[run.cohort],
            initial_centroids[run.cohort][:2],
        )
        first_sq_distances = brute_force.squared_distances(points, centroids)
        centroids = np.vstack(
            [
                brute_force.cluster_means(points, first_sq_distances.argmin(axis=1)),
                points[first_sq_distances.min(axis=1).argmax()],
            ]
        )
        second_sq_distances = brute_force.squared_distances(points, centroids)
        assert first_inertias[run.cohort] == pytest.approx(
            first_sq_distances.min(axis=1).sum()
        )
        assert run.inertia == pytest.approx(second_sq_distances.min(axis=1).sum())
        expected_centroids = brute_force.cluster_means(
            points, second_sq_distances.argmin(axis=1)
        )
        assert np.divide(run.sums, np.c_[run.sizes]) == pytest.approx(
            expected_centroids
        )


def test_empty_input_returns_no_labels(spark):
    assert (
        segment_groups(
            create_local_df(spark, [], RECORDS_SCHEMA), "school", "student_id", 2
        ).collect()
        == []
    )


@pytest.mark.parametrize("k", [None, 4])
def test_small_cohort_fit_matches_distributed_fit_without_shuffling_runs(
    spark, monkeypatch, k
):
    rng = np.random.default_rng(5)
    config = SearchConfig(starts=3)
    points_by_cohort = {
        str(size): rng.normal(size=(size, 2)) for size in (3, 5, 30, 45)
    }
    points_by_cohort["copies"] = np.repeat(rng.normal(size=(3, 2)), 4, axis=0)
    vectors, cohorts = make_vectors_and_cohorts(spark, points_by_cohort)

    def fit_and_collect() -> list[pa.Table]:
        centroids, scores = grouped_kmeans.fit_cohorts(vectors, cohorts, k, config)
        return [
            centroids.toArrow(),
            *([] if k else [scores.selectExpr("cohort", "inline(scores)").toArrow()]),
        ]

    with monkeypatch.context() as patch:
        patch.setattr(
            CohortBlocks, "total", lambda *_, **__: pytest.fail("Runs were shuffled.")
        )
        small_cohort_results = fit_and_collect()
    monkeypatch.setattr(grouped_kmeans, "SMALL_COHORT_ROWS", 0)
    for actual, expected in zip(small_cohort_results, fit_and_collect(), strict=True):
        assert_same_rows(actual, expected)

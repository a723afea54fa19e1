"""Tests for fitted segments and silhouette estimates, checked against brute force on dense vectors."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortwise import limits
from cohortwise.operators import passes, prototypes
from cohortwise.operators.kmeans import SearchConfig
from cohortwise.operators.preparation import get_feature_layout
from cohortwise.operators.segmentation import PreparedCohort, segment_groups
from cohortwise.operators.segments import summarize_segments
from cohortwise.plans import rosters, silhouettes
from cohortwise.plans.exports import cohort_full_run
from cohortwise.plans.prototypes import cluster_assign, cluster_summary
from cohortwise.plans.rosters_sql import WITH_TYPES
from cohortwise.sources.tables import read_table
from cohortwise.workspace import create_local_df
from tests import brute_force
from tests.odd_tables import STUDENTS_SCHEMA, make_student
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    get_reference_sql,
    table,
    write_tables,
)


def to_sorted_pandas(data, sort_key: str = "student_id") -> pd.DataFrame:
    pdf = data.toPandas() if hasattr(data, "toPandas") else data.to_pandas()
    return pdf.sort_values(sort_key, ignore_index=True)


def write_cohort(tmp_path, students: list[dict]) -> str:
    return write_tables(tmp_path, students=table(STUDENTS_SCHEMA, students))


def read_feature_matrix(data_dir: str) -> np.ndarray:
    return brute_force.feature_matrix(to_sorted_pandas(read_rows(data_dir, "students")))


def read_prototype_centres(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    prototype_rows = to_sorted_pandas(read_rows(data_dir, "prototypes"), "prototype_id")
    centres = brute_force.feature_matrix(
        read_rows(data_dir, "students").to_pandas(), prototype_rows
    )
    return prototype_rows["prototype_id"].to_numpy(), centres


def assert_converged(
    points: np.ndarray, labels: np.ndarray, k: int, inertia: float
) -> None:
    """Assert that no cluster is empty and that recomputing the centres barely changes labels or inertia."""
    assert set(labels) == set(range(k))
    distances = brute_force.squared_distances(
        points, brute_force.cluster_means(points, labels)
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert inertia == pytest.approx(
        distances[np.arange(len(labels)), labels].sum(), rel=1e-4, abs=1e-9
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a cohort with three well-separated clusters and a unique ``reason`` value per student."""
    rng = random.Random(2)
    profiles = [(4, 60, 1), (11, 5, 9), (19, 30, 5)]
    students = [
        make_student(
            n,
            g1=grade,
            g2=grade + rng.randint(0, 1),
            absences=absences,
            studytime=studytime,
            reason=str(n),
        )
        for n, (grade, absences, studytime) in enumerate(profiles * 200)
    ]
    return write_cohort(tmp_path_factory.mktemp("planted"), students)


def test_segments_are_named_by_their_rounded_means(spark):
    rows = [
        (0, 2.0, 95.0, 2.0),
        (0, 2.762, 96.4, 2.48),
        (1, 1.2, 94.0, 1.0),
        (1, 2.0, 95.724, 2.2),
    ]
    labelled_df = create_local_df(
        spark, rows, "cluster int, gpa double, attendance double, workload double"
    )
    assert sorted(summarize_segments(labelled_df).collect()) == [
        (0, 2, 2.38, 95.7, 2.24, "Higher-performing / stable"),
        (1, 2, 1.6, 94.86, 1.6, "At-risk / needs academic support"),
    ]


def test_group_labels_are_independent_of_other_groups_and_size_limits(
    spark, odd_dir, set_limit
):
    students_df = read_table(spark, odd_dir, "students")
    records_df = get_feature_layout(students_df).records(
        students_df, ["student_id", "school"]
    )

    def compute_labels(df):
        return segment_groups(
            df, "school", "student_id", 3, SearchConfig(starts=3, max_iterations=3)
        ).toArrow()

    baseline = compute_labels(records_df)
    largest_school = Counter(baseline["school"].drop_null().to_pylist()).most_common(1)[
        0
    ][0]
    single_group_labels = compute_labels(
        records_df.where(records_df["school"] == largest_school)
    )
    assert_same_rows(
        single_group_labels,
        baseline.filter(baseline["school"].to_numpy() == largest_school),
    )
    for limit, value in ((limits.BLOCK_ROWS, 20), (limits.BROADCAST_BYTES, 0)):
        set_limit(limit, value)
        assert_same_rows(compute_labels(records_df), baseline)


@pytest.mark.parametrize("large", [False, True], ids=["whole", "in blocks"])
def test_roster_files_are_segmented_independently(
    spark, odd_dir, tmp_path, set_limit, large
):
    if large:
        set_limit(limits.BLOCK_ROWS, 10)
        set_limit(limits.SUMMARY_ROWS, 5)
    labelled = to_sorted_pandas(
        rosters.roster_segment(spark, odd_dir, str(tmp_path)), "student_number"
    )
    sql = f"{WITH_TYPES} FROM entries JOIN types USING (file_id, column_name) WHERE column_name != 'G3'"
    entries = run_sql(f"{sql} ORDER BY byte_offset", odd_dir).to_pandas()
    assert set(labelled["file_id"]) == {1, 2, 3, 9, 12, 14}
    for file_id, file_rows in labelled.groupby("file_id"):
        columns = {
            name: column[
                "entry" if "string" in set(column["data_type"]) else "parsed"
            ].to_numpy()
            for name, column in entries[entries["file_id"] == file_id].groupby(
                "column_name"
            )
        }
        points = brute_force.feature_matrix(pd.DataFrame(columns))
        labels = file_rows["cluster"].to_numpy()
        (metrics,) = (
            file_rows[["feature_count", "k", "inertia", "silhouette_score"]]
            .drop_duplicates()
            .itertuples()
        )
        assert metrics.feature_count == points.shape[1]
        assert_converged(points, labels, metrics.k, metrics.inertia)
        exact_score = brute_force.silhouette_scores(points, labels).mean()
        assert metrics.silhouette_score == pytest.approx(exact_score, abs=1e-6)
    skip_reasons = dict(spark.read.parquet(f"{tmp_path}/files_not_segmented").collect())
    assert skip_reasons.keys() == {4, 5, 6, 7, 8, 10, 11, 13}
    assert (skip_reasons[10], skip_reasons[11]) == (
        "too_few_distinct_rows",
        "too_few_rows",
    )
    max_k_df = (
        spark.read.parquet(f"{tmp_path}/roster_model_selection")
        .groupBy("file_id")
        .max("k")
    )
    assert dict(max_k_df.collect()) == {1: 8, 2: 8, 3: 2, 9: 2, 12: 2, 14: 8}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_estimated_silhouettes_are_close_to_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points, (ids, centres) = read_feature_matrix(data_dir), read_prototype_centres(
        data_dir
    )
    distances = brute_force.squared_distances(points, centres).round(9)
    labels = ids[distances.argmin(axis=1)]
    exact_scores = brute_force.silhouette_scores(points, labels)
    estimates = silhouettes.silhouette_estimate(spark, data_dir).collect()
    assert {row.cluster: row.student_count for row in estimates} == dict(
        pd.Series(labels).value_counts()
    )
    for row in estimates:
        assert row.cluster_silhouette == pytest.approx(
            exact_scores[labels == row.cluster].mean(), abs=0.004
        )
        assert row.overall_silhouette == pytest.approx(exact_scores.mean(), abs=0.002)

    candidates = silhouettes.best_k(spark, data_dir).collect()
    assert [row.k for row in candidates] == list(range(2, len(ids) + 1))
    best_candidate = max(candidates, key=lambda row: row.silhouette_score)
    assert [row for row in candidates if row.chosen] == [best_candidate]
    for row in candidates:
        exact_scores = brute_force.silhouette_scores(
            points, distances[:, : row.k].argmin(axis=1)
        )
        assert row.silhouette_score == pytest.approx(exact_scores.mean(), abs=0.002)


def test_cluster_assign_matches_sql_above_prototype_unroll_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(prototypes, "UNROLLED_PROTOTYPES", 1)
    assert_same_rows(
        cluster_assign(spark, odd_dir).toArrow(),
        run_sql(get_reference_sql(cluster_assign), odd_dir),
    )

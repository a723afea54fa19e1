"""Tests for retraining stored segments from the change feed, checked against Lloyd's algorithm on dense vectors."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortwise.errors import InputError
from cohortwise.operators import segmentation
from cohortwise.operators.changes import apply_updates
from cohortwise.plans.changes import segment_refresh
from cohortwise.plans.changes_sql import STUDENTS_UPSERT
from cohortwise.sources import models
from cohortwise.sources.tables import SCHEMAS, read_table
from cohortwise.standard import AT_RISK_SEGMENT, STABLE_SEGMENT
from tests import brute_force
from tests.odd_tables import PROTOTYPES_SCHEMA, STUDENTS_SCHEMA, make_student
from tests.support import assert_same_rows, read_rows, run_sql, table, write_tables

WEAK, MIDDLING, STRONG = 3, 70, 2**40
STUDENT_PROFILES = {
    WEAK: {"absences": 30, "g1": 2, "g2": 2, "g3": 2},
    MIDDLING: {"absences": 15, "g1": 10, "g2": 10, "g3": 10},
    STRONG: {"absences": 0, "g1": 18, "g2": 18, "g3": 18},
}


def make_updates(*changes: tuple[int, int, int | None]):
    """Build updates from (update_id, student_id, profile_id) tuples; a None profile marks a withdrawal."""
    rows = [
        {
            "update_id": update_id,
            "student_id": student_id,
            "received_at": datetime(2026, 1, 1),
            "studytime": "2",
        }
        | {"withdrawn": profile_id is None}
        | {
            name: str(value)
            for name, value in STUDENT_PROFILES.get(profile_id, {}).items()
        }
        for update_id, student_id, profile_id in changes
    ]
    return table(SCHEMAS["student_updates"], rows)


def write_three_segment_cohort(
    data_dir: Path, *changes: tuple[int, int, int | None]
) -> str:
    """Write six students (0-1 weak, 2-3 middling, 4-5 strong), their prototypes and the given updates."""
    students = [
        make_student(student_id, **list(STUDENT_PROFILES.values())[student_id // 2])
        for student_id in range(6)
    ]
    prototypes = table(
        PROTOTYPES_SCHEMA,
        [
            {"prototype_id": profile_id} | values
            for profile_id, values in STUDENT_PROFILES.items()
        ],
    )
    return write_tables(
        data_dir,
        students=table(STUDENTS_SCHEMA, students),
        prototypes=prototypes,
        student_updates=make_updates(*changes),
    )


def test_refresh_matches_brute_force_kmeans(spark, sample_dir):
    def compute_converged_distances(
        points: np.ndarray, initial_centres: np.ndarray
    ) -> np.ndarray:
        return brute_force.squared_distances(
            points, brute_force.run_lloyd(points, initial_centres)[0]
        )

    before = (
        read_rows(sample_dir, "students")
        .to_pandas()
        .set_index("student_id")
        .sort_index()
    )
    prototypes = (
        read_rows(sample_dir, "prototypes")
        .to_pandas()
        .set_index("prototype_id")
        .sort_index()
    )
    distances = compute_converged_distances(
        brute_force.feature_matrix(before),
        brute_force.feature_matrix(before, prototypes),
    )
    old_labels = pd.Series(prototypes.index[distances.argmin(axis=1)], before.index)
    upserted = (
        run_sql(STUDENTS_UPSERT, sample_dir)
        .to_pandas()
        .set_index("student_id")
        .sort_index()
    )
    after = upserted.join(before, rsuffix="_before")[before.columns]
    points = brute_force.feature_matrix(after)
    is_retained = after.index.isin(before.index)
    retained_labels = old_labels[after.index[is_retained]].to_numpy()
    distances = compute_converged_distances(
        points, brute_force.cluster_means(points[is_retained], retained_labels)
    )

    transitions = (
        segment_refresh(spark, sample_dir)
        .toPandas()
        .set_index("student_id")
        .sort_index()
    )
    assert list(transitions.index) == list(before.index.union(after.index))
    assert list(transitions["old_cluster"].dropna()) == list(old_labels)
    assert list(transitions["new_cluster"][after.index]) == list(
        np.unique(retained_labels)[distances.argmin(axis=1)]
    )
    assert list(transitions["squared_distance"].dropna()) == pytest.approx(
        distances.min(axis=1)
    )


def test_segment_ids_are_stable_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    data_dir = write_three_segment_cohort(
        tmp_path, (1, 2, None), (2, 3, None), (2, 3, None)
    )
    output_dir = str(tmp_path / "out")
    store = models.SegmentStore(spark, f"{output_dir}/segments")
    original_replace_table = models.replace_table

    def fail_before_writing_new_labels(df, path: str):
        if path.endswith("labels/1"):
            raise InterruptedError
        return original_replace_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "replace_table", fail_before_writing_new_labels)
        segment_refresh(spark, data_dir, output_dir)
    assert store.labels().count() == 6 and store.model().sizes == dict.fromkeys(
        STUDENT_PROFILES, 2
    )
    segment_refresh(spark, data_dir, output_dir)
    assert store.model().sizes == {WEAK: 2, STRONG: 2}

    # The update for student 2 is older than their withdrawal.
    write_tables(
        tmp_path,
        student_updates=make_updates((0, 2, WEAK), (3, 0, STRONG), (4, 9, WEAK)),
    )
    transitions_df = segment_refresh(spark, data_dir, output_dir)
    assert sorted(transitions_df.collect()) == [
        (0, "moved", WEAK, STRONG, 0, AT_RISK_SEGMENT, STABLE_SEGMENT),
        (1, "stayed", WEAK, WEAK, 0, AT_RISK_SEGMENT, AT_RISK_SEGMENT),
        (2, "removed", MIDDLING, None, None, STABLE_SEGMENT, None),
        (3, "removed", MIDDLING, None, None, STABLE_SEGMENT, None),
        (4, "stayed", STRONG, STRONG, 0, STABLE_SEGMENT, STABLE_SEGMENT),
        (5, "stayed", STRONG, STRONG, 0, STABLE_SEGMENT, STABLE_SEGMENT),
        (9, "added", None, WEAK, 0, None, AT_RISK_SEGMENT),
    ]
    assert_same_rows(
        segment_refresh(spark, data_dir, output_dir).toArrow(), transitions_df.toArrow()
    )
    assert store.versions() == [0, 1, 2]
    merged_df = apply_updates(
        *(read_table(spark, data_dir, name) for name in ("students", "student_updates"))
    )
    assert_same_rows(store.model().place(merged_df).toArrow(), store.labels().toArrow())


def test_edge_case_updates_leave_every_remaining_student_labelled(spark, odd_dir):
    remaining = (
        segment_refresh(spark, odd_dir).where("change_kind != 'removed'").toPandas()
    )
    assert sorted(remaining["student_id"]) == sorted(
        run_sql(STUDENTS_UPSERT, odd_dir)["student_id"].to_pylist()
    )
    assert (
        np.isfinite(remaining["squared_distance"]).all()
        and remaining["new_interpretation"].notna().all()
    )


def test_refresh_rejects_fully_replaced_cohort(spark, tmp_path):
    data_dir = write_three_segment_cohort(
        tmp_path, *((i, i, None) for i in range(6)), (9, 9, WEAK)
    )
    with pytest.raises(InputError, match="No student of the earlier segments remains"):
        segment_refresh(spark, data_dir)


def test_students_and_labels_are_not_broadcast(spark, tmp_path, monkeypatch):
    students_df = read_table(spark, write_three_segment_cohort(tmp_path), "students")
    captured_dfs = []
    cohort = segmentation.PreparedCohort.fit(students_df)
    monkeypatch.setattr(
        segmentation, "materialize", lambda df: captured_dfs.append(df) or df
    )
    initial_centres = cohort.around_members(
        students_df.selectExpr("student_id", "student_id div 2 AS cluster")
    )
    assert initial_centres.ids == [0, 1, 2]
    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin [student_id" in plan
        and "BroadcastHashJoin [student_id" not in plan
    )

"""High-cardinality tests on 60,000 students at default settings, where a few rows or rare categories determine the result."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortwise import limits
from cohortwise.operators import passes
from cohortwise.operators.preparation import Preparation
from cohortwise.operators.segmentation import PreparedCohort
from cohortwise.plans import silhouettes
from cohortwise.plans.profiles_sql import TEXT_COLUMNS
from cohortwise.sources.tables import STREAM_SCHEMAS, read_table
from cohortwise.streaming.intake import stream_assign_clusters, stream_kmeans_update
from tests.odd_tables import PROTOTYPES_SCHEMA, STUDENTS_SCHEMA, make_student
from tests.support import table, write_tables

COHORT_SIZE = 60_000
DEFAULT_CATEGORIES = dict.fromkeys(TEXT_COLUMNS, "usual")
ALTERNATE_CATEGORIES = dict.fromkeys(["sex", "address", "mjob", "fjob"], "other")


def compute_inertia(students: pd.DataFrame, labels: np.ndarray) -> float:
    """Compute the within-cluster sum of squares, using category counts instead of one-hot vectors."""
    scaled_grades = students[["g1", "g2"]] / students[["g1", "g2"]].std(ddof=0)
    inertia = (
        ((scaled_grades - scaled_grades.groupby(labels).transform("mean")) ** 2)
        .sum(axis=0)
        .sum()
    )
    for column in TEXT_COLUMNS:
        counts = pd.crosstab(labels, students[column])
        inertia += COHORT_SIZE - ((counts**2).sum(axis=1) / counts.sum(axis=1)).sum()
    return inertia


def test_k_sweep_broadcasts_centroids_with_50k_categories(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(passes, "_run_joined")
    ids = np.arange(COHORT_SIZE)
    g1, g2 = np.array([(3, 3), (10, 18), (18, 10)])[ids % 3].T
    students = pd.DataFrame(
        DEFAULT_CATEGORIES
        | {"student_id": ids, "g1": g1, "g2": g2, "reason": (ids % 50_000).astype(str)}
    )
    cohort = PreparedCohort.fit(
        read_table(
            spark, write_tables(tmp_path, students=pa.table(students)), "students"
        )
    )
    model = cohort.segment()
    labelled = (
        model.label(cohort.vectors()).selectExpr("student_id % 3", "cluster").distinct()
    )
    assert model.k == labelled.count() == 3
    assert model.scores[1]["inertia"] == pytest.approx(
        compute_inertia(students, ids % 3)
    )


@pytest.fixture(scope="module")
def free_text_dir(tmp_path_factory) -> str:
    """Write a cohort of identical students, each with a unique ``reason``. The last two also differ in four other columns."""
    students = [
        make_student(
            n,
            **DEFAULT_CATEGORIES
            | (ALTERNATE_CATEGORIES if n >= COHORT_SIZE - 2 else {})
            | {"reason": f"r{n:06}"},
        )
        for n in range(COHORT_SIZE)
    ]
    prototypes = [students[n] | {"prototype_id": n} for n in (0, COHORT_SIZE - 1)]
    intake = [
        students[n]
        | {"student_id": COHORT_SIZE + n}
        | ({"reason": "unseen"} if n % 2 else {})
        for n in range(4_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("free_text"),
        students=table(STUDENTS_SCHEMA, students),
        prototypes=table(PROTOTYPES_SCHEMA, prototypes),
        new_students=table(STREAM_SCHEMAS["new_students"], intake),
    )


def test_silhouette_estimate_includes_rare_categories(spark, free_text_dir):
    small_cluster = (
        silhouettes.silhouette_estimate(spark, free_text_dir)
        .where("student_count = 2")
        .first()
    )
    assert small_cluster.cluster_silhouette == pytest.approx(1 - (2 / 10) ** 0.5)


def test_streaming_centroids_include_every_feature(spark, free_text_dir):
    drift = stream_kmeans_update(spark, free_text_dir, k=1).where(
        "column_name = 'reason'"
    )
    totals = drift.selectExpr(
        "count(DISTINCT feature_no)", "sum(fitted_value)", "sum(current_value)"
    ).first()
    assert totals == pytest.approx(
        (COHORT_SIZE, 1, (COHORT_SIZE + 2_000) / (COHORT_SIZE + 4_000))
    )


def test_frequent_unseen_category_does_not_skew_partitions(
    spark, free_text_dir, tmp_path
):
    session = spark.newSession()
    settings = {
        limits.BROADCAST_BYTES.setting: 0,
        limits.GROUP_ROWS.setting: 400,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    labels = stream_assign_clusters(session, free_text_dir, str(tmp_path))
    preparation = Preparation.from_positions(
        session.read.parquet(f"{tmp_path}/frozen_preparation")
    )
    encoded = preparation.encode(
        read_table(session, free_text_dir, "new_students"), "student_id"
    )
    for df in (
        labels.selectExpr("input_file_name()"),
        encoded.selectExpr("spark_partition_id()"),
    ):
        rows_per_task = df.toPandas().value_counts()
        assert rows_per_task.sum() == 4_000 and rows_per_task.max() < 1_000

"""Jobs that evaluate existing clusterings using the Euclidean silhouette score."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import kmeans
from cohortwise.operators.exact_silhouette import (
    compute_label_silhouettes,
    compute_point_silhouettes,
    filter_valid_vectors,
)
from cohortwise.operators.features import INPUT_COLUMNS
from cohortwise.operators.groups import lookup_join
from cohortwise.plans.inputs import load_advice_with_clusters, load_cohort_and_centres
from cohortwise.sources.tables import read_table
from cohortwise.workspace import create_local_df, materialize


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-cluster and overall silhouette scores of the prototype clusters."""
    cohort, centres = load_cohort_and_centres(spark, data_dir)
    metrics = cohort.score(centres, [centres.k])
    overall_score = metrics["scores"][0]["silhouette_score"]
    rows = [
        (centres.ids[index], size, score, overall_score)
        for index, size, score in metrics["clusters"]
    ]
    schema = "cluster bigint, student_count bigint, cluster_silhouette double, overall_silhouette double"
    return create_local_df(spark, rows, schema)


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k by silhouette score, using the k prototypes with the lowest ids for each candidate."""
    cohort, centres = load_cohort_and_centres(spark, data_dir)
    k_values = range(2, min(kmeans.MAX_K, centres.k) + 1)
    rows = [
        (
            score["k"],
            score["silhouette_score"],
            score["chosen"] and score["silhouette_score"] is not None,
        )
        for score in (cohort.score(centres, k_values)["scores"] if k_values else [])
    ]
    return create_local_df(
        spark, rows, "k int, silhouette_score double, chosen boolean"
    )


def silhouette_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's exact silhouette score over the GPA, attendance and workload features."""
    point_expr = f"array({', '.join(INPUT_COLUMNS.values())}) AS point"
    students = load_advice_with_clusters(spark, data_dir)
    points = materialize(
        students.selectExpr("student_id", "cluster AS label", point_expr)
    )
    scored = lookup_join(
        points,
        materialize(compute_point_silhouettes(points)),
        ["label", "point"],
        "student_id",
    )
    metric_columns = ["own_distance", "other_distance", "silhouette"]
    return scored.selectExpr("student_id", "label AS cluster", *metric_columns)


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette scores of the labelled vectors in ``embeddings``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return compute_label_silhouettes(
        filter_valid_vectors(embeddings, "embedding", "label")
    )

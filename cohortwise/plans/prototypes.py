"""Segment students using staff-defined prototypes as cluster centroids."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import (
    count_true,
    extend,
    explode_rows,
    aliased_columns,
    text,
)
from cohortwise.operators import segments
from cohortwise.operators.advice import OUTCOME_COUNTS, OUTCOMES
from cohortwise.operators.kmeans import MAX_K
from cohortwise.plans.inputs import (
    load_advice_with_clusters,
    load_cohort_and_prototypes,
)

TRAITS_PER_CLUSTER = 10
OUTLIER_RATE_DENOMINATOR = 100


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each student to the nearest prototype."""
    students, prototypes = load_cohort_and_prototypes(spark, data_dir)
    assigned = prototypes.assign(prototypes.preparation.impute(students))
    return assigned.select("student_id", "cluster", "squared_distance")


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve: the inertia for each k, using the first k prototypes."""
    students, prototypes = load_cohort_and_prototypes(spark, data_dir)
    k_values = range(2, min(MAX_K, len(prototypes.centres)) + 1)
    assignments = explode_rows(
        prototypes.with_distances(prototypes.preparation.impute(students)),
        [],
        ({"k": str(k), **prototypes.nearest(first=k)} for k in k_values),
        "k int, cluster bigint, squared_distance double",
    )
    clusters = assignments.groupBy("k", "cluster")
    clusters = clusters.agg(
        *aliased_columns(members="count(*)", cost="sum(squared_distance)")
    )
    return clusters.groupBy("k").agg(
        *aliased_columns(
            inertia="sum(cost)",
            occupied="int(count(*))",
            largest_cluster="max(members)",
        )
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's feature means and label it at-risk, stable or mixed."""
    return segments.summarize_segments(load_advice_with_clusters(spark, data_dir))


def cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's first two feature vector components and cluster label for a scatter plot."""
    students, prototypes = load_cohort_and_prototypes(spark, data_dir)
    preparation = prototypes.preparation

    def build_feature_expr(index: int) -> str:
        if index < len(preparation.numeric):
            return preparation.scaled(list(preparation.numeric)[index])
        return f"double({count_true(f'{slot} = {index}' for slot in preparation.slots.values())})"

    axes = aliased_columns(x=build_feature_expr(0), y=build_feature_expr(1))
    has_text_axis = len(preparation.numeric) < len(axes)
    prepared = (
        preparation.encode(students, "student_id")
        if has_text_axis
        else preparation.impute(students)
    )
    return prototypes.assign(prepared).select("student_id", *axes, "cluster")


def cluster_scatter_grid(
    spark: SparkSession, data_dir: str, bin_width: float = segments.GRID_STEP
) -> DataFrame:
    """Count students per cluster and 2D bin so that cohorts of any size can be plotted."""
    return segments.bin_scatter_points(cluster_projection(spark, data_dir), bin_width)


def cluster_traits(
    spark: SparkSession, data_dir: str, top_n: int = TRAITS_PER_CLUSTER
) -> DataFrame:
    """Find the encoded features whose mean in each segment differs most from the cohort mean."""
    students, prototypes = load_cohort_and_prototypes(spark, data_dir)
    assigned = prototypes.assign(prototypes.preparation.encode(students, "student_id"))
    traits = segments.find_distinguishing_features(
        assigned, prototypes.preparation, top_n
    )
    feature_keys = ["feature_no", "column_name", "category"]
    return traits.select(
        "cluster", "trait_rank", *feature_keys, "cluster_mean", "cohort_mean"
    )


def cluster_outliers(
    spark: SparkSession, data_dir: str, rate_denominator: int = OUTLIER_RATE_DENOMINATOR
) -> DataFrame:
    """List the students farthest from their cluster's prototype, for individual review."""
    outliers = segments.find_cluster_outliers(
        cluster_assign(spark, data_dir), rate_denominator
    )
    columns = [
        "student_id",
        "cluster",
        "outlier_rank",
        "squared_distance",
        "distance_ratio",
    ]
    return outliers.select(*columns)


def segment_decision_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rule-based outcomes against the labeled segments."""
    mean_exprs = {
        f"{name}_mean": f"avg(urgent_cv) FILTER (WHERE outcome = '{name}')"
        for name in OUTCOMES
    }
    students = load_advice_with_clusters(spark, data_dir)
    summary = extend(
        segments.summarize_segments(students, **OUTCOME_COUNTS, **mean_exprs),
        size="student_count",
    )
    row_exprs = (
        {
            "outcome": text(name),
            "interpretation": "interpretation",
            "student_count": f"{name}_count",
            "cluster_share": f"{name}_count / size",
            "mean_urgent_cv": f"{name}_mean",
        }
        for name in OUTCOMES
    )
    return explode_rows(summary, ["cluster"], row_exprs).where("student_count > 0")

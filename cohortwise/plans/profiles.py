"""Column profiling jobs for the cohort, individual schools, staff-recorded facts and new intakes."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.numbers import finite_or_null
from cohortwise.functions.sql import count_true, extend, identifier, aliased_columns
from cohortwise.operators.preparation import get_feature_layout
from cohortwise.operators.profile import (
    QUARTILES,
    ColumnLayout,
    describe,
    compute_profile_drift,
    value_counts,
)
from cohortwise.sources.exports import export_csv
from cohortwise.sources.tables import read_table
from cohortwise.workspace import materialize, resolve_output_dir

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def describe_cohort(students: DataFrame) -> DataFrame:
    return describe(students, ColumnLayout.of(students, without=["student_id"])).drop(
        "null_count"
    )


def describe_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact statistics for every cohort column and export them as CSV."""
    profile = materialize(describe_cohort(read_table(spark, data_dir, "students")))
    path = f"{resolve_output_dir(spark, output_dir)}/dataset_description"
    export_csv(profile.coalesce(1).sortWithinPartitions("column_no"), path)
    return profile


def describe_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column by school, including null counts."""
    students = read_table(spark, data_dir, "students")
    layout = ColumnLayout.of(students, without=["student_id", "school"])
    return describe(students, layout, ["school"]).drop("column_no")


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staff-recorded facts by concept, using fixed-size sketches and a single shuffle."""
    facts = extend(
        read_table(spark, data_dir, "student_facts"), degree=finite_or_null("degree")
    )
    probabilities = ", ".join(f"{q}D" for q in QUARTILES.values())
    quartiles_expr = (
        f"percentile_approx(degree, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    hll_sketch_expr = f"hll_sketch_agg(student_id, {HLL_PRECISION_BITS})"
    return facts.groupBy("concept").agg(
        *aliased_columns(
            row_count="count(*)",
            non_null="count(degree)",
            mean="avg(degree)",
            min_value="min(degree)",
            max_value="max(degree)",
            **{
                name: f"{quartiles_expr}[{index}]"
                for index, name in enumerate(QUARTILES)
            },
            distinct_students=f"hll_sketch_estimate({hll_sketch_expr})",
        )
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions of the cohort and of the feature matrix used for clustering."""
    students = read_table(spark, data_dir, "students")
    layout = ColumnLayout.of(students, without=["student_id"])
    feature_layout = get_feature_layout(students)
    text_value_counts = value_counts(
        ColumnLayout(feature_layout.text, ()).records(students)
    )
    num_categories = (
        text_value_counts.where("text IS NOT NULL").groupBy().count().scalar()
    )
    is_complete_expr = " AND ".join(
        f"isnotnull({identifier(name)})" for name in layout.columns
    )
    shape = students.agg(
        *aliased_columns(
            row_count="count(*)",
            column_count=str(len(layout.columns)),
            numeric_columns=str(len(layout.numeric)),
            text_columns=str(len(layout.text)),
            complete_rows=f"count_if({is_complete_expr})",
            scaled=count_true(
                f"count({expr}) > 0" for expr in feature_layout.number_values(students)
            ),
        )
    )
    return shape.withColumn("matrix_columns", shape["scaled"] + num_categories).drop(
        "scaled"
    )


def intake_profile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift between the cohort and a new intake to check whether saved models still apply."""
    students = read_table(spark, data_dir, "students")
    intake = read_table(spark, data_dir, "new_students")
    return compute_profile_drift(
        students, intake, ColumnLayout.of(students, without=["student_id"])
    )

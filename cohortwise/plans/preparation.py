"""Standalone jobs for each preprocessing step from mixed-type student records to the feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import identifier, aliased_columns
from cohortwise.operators.preparation import Preparation, get_feature_layout
from cohortwise.operators.profile import ColumnLayout
from cohortwise.sources.models import load_preparation, save_preparation
from cohortwise.sources.tables import read_table
from cohortwise.workspace import resolve_output_dir


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric feature column with its exact median."""
    students = read_table(spark, data_dir, "students")
    numeric_columns = get_feature_layout(students).numeric
    imputed = Preparation.fit(
        students, ColumnLayout(numeric_columns, numeric_columns)
    ).impute(students)
    double_columns = aliased_columns(
        **{name: f"double({identifier(name)})" for name in numeric_columns}
    )
    return imputed.select("student_id", *double_columns, "filled_count")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each text column with its mode."""
    students = read_table(spark, data_dir, "students")
    text_columns = get_feature_layout(students).text
    imputed = Preparation.fit(students, ColumnLayout(text_columns, ())).impute(students)
    return imputed.selectExpr(
        "student_id", *map(identifier, text_columns), "filled_count"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize each numeric feature column; all-null columns stay null."""
    students = read_table(spark, data_dir, "students")
    numeric_columns = get_feature_layout(students).numeric
    preparation = Preparation.fit(
        students, ColumnLayout(numeric_columns, numeric_columns)
    )
    scaled_exprs = dict.fromkeys(numeric_columns, "double(NULL)")
    scaled_exprs |= {name: preparation.scaled(name) for name in preparation.numeric}
    return preparation.impute(students).select(
        "student_id", *aliased_columns(**scaled_exprs)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cohort as a sparse matrix in long format, with one row per student and feature column."""
    students = read_table(spark, data_dir, "students")
    return _build_matrix_cells(Preparation.fit(students), students)


def preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the imputation values, scaling parameters and categories for the feature matrix."""
    preparation = Preparation.fit(read_table(spark, data_dir, "students"))
    return save_preparation(
        preparation, f"{resolve_output_dir(spark, output_dir)}/preparation"
    )


def preprocessor_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode a new intake with the cohort's saved preprocessor; unseen categories encode as all zeros."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    preprocessor_fit(spark, data_dir, resolved_dir)
    preparation = load_preparation(spark, f"{resolved_dir}/preparation")
    return _build_matrix_cells(preparation, read_table(spark, data_dir, "new_students"))


def _build_matrix_cells(preparation: Preparation, students: DataFrame) -> DataFrame:
    return preparation.cells(preparation.encode(students, "student_id"), ["student_id"])

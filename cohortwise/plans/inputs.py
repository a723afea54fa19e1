"""Shared job inputs: the ``students`` table with fitted statistics and preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.advice import advise
from cohortwise.operators.features import SCORING_COLUMNS, fit_statistics
from cohortwise.operators.preparation import Preparation
from cohortwise.operators.prototypes import Prototypes
from cohortwise.operators.segmentation import PreparedCohort, Segmentation
from cohortwise.sources.tables import read_table
from cohortwise.workspace import run_concurrently


def load_advised_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort with all columns added by ``advise``."""
    students = read_table(spark, data_dir, "students")
    return advise(students, fit_statistics(students))


def load_cohort_and_prototypes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Prototypes]:
    """Load the cohort and encode the prototypes with a ``Preparation`` fitted on it."""
    students = read_table(spark, data_dir, "students")
    return students, _load_encoded_prototypes(students, data_dir)


def load_cohort_and_centres(
    spark: SparkSession, data_dir: str
) -> tuple[PreparedCohort, Segmentation]:
    """Prepare the cohort for clustering and load the prototypes as cluster centres."""
    cohort = PreparedCohort.fit(read_table(spark, data_dir, "students"))
    return cohort, cohort.around(read_table(spark, data_dir, "prototypes"))


def load_advice_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's advice and nearest prototype in a single scan, avoiding a join between them."""
    students = read_table(spark, data_dir, "students")
    statistics, prototypes = run_concurrently(
        spark,
        lambda: fit_statistics(students),
        lambda: _load_encoded_prototypes(students, data_dir),
    )
    # Compute advice last, from the unimputed values, so its columns cannot overwrite features of the same name.
    with_raw_values = students.selectExpr(
        "*", f"struct({', '.join(SCORING_COLUMNS)}) AS _unfilled"
    )
    assigned = prototypes.assign(prototypes.preparation.impute(with_raw_values))
    return advise(assigned.select("student_id", "cluster", "_unfilled.*"), statistics)


def _load_encoded_prototypes(students: DataFrame, data_dir: str) -> Prototypes:
    spark = students.sparkSession
    prototypes, preparation = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "prototypes"),
        lambda: Preparation.fit(students),
    )
    return Prototypes.encode(prototypes, preparation)

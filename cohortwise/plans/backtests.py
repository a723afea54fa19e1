"""Backtests of advice and segments against students' final grades."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.advice import apply_standard_rules
from cohortwise.operators.backtest import summarize_grades_by_group
from cohortwise.operators.features import SCORING_COLUMNS, fit_statistics, with_features
from cohortwise.operators.rule_learning import EARLY_GRADES, PASS_MARK
from cohortwise.plans.inputs import load_cohort_and_centres
from cohortwise.plans.segmentation import settle
from cohortwise.workspace import resolve_output_dir, run_concurrently


def final_grade_backtest(
    spark: SparkSession, data_dir: str, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Measure how well advice and segments predict final grades and failures.

    Both are computed without the final grade. The segments match ``kmeans_refine``, and the advice
    averages only the first two grades.
    """
    cohort, prototypes = load_cohort_and_centres(spark, data_dir)
    statistics, (centres, _) = run_concurrently(
        spark,
        lambda: fit_statistics(cohort.students, EARLY_GRADES),
        lambda: settle(cohort, prototypes, resolve_output_dir(spark, None)),
    )
    labelled = centres.label(cohort.vectors(SCORING_COLUMNS))
    advised = apply_standard_rules(with_features(labelled, statistics, EARLY_GRADES))
    group_columns = {"segment": "cluster", "advice": "outcome"}
    return summarize_grades_by_group(
        advised, group_columns, "g3", pass_mark
    ).withColumnRenamed("mean_grade", "mean_g3")

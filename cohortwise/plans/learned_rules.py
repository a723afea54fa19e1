"""Advice based on rules learned from the cohort's final grades."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.advice import DECISION_COLUMNS
from cohortwise.operators.rule_learning import PASS_MARK, RuleModel
from cohortwise.sources.models import load_rule_model, save_rule_model
from cohortwise.sources.tables import read_table
from cohortwise.workspace import resolve_output_dir


def learn_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """Fit a rule model on the cohort's final grades, save it, then reload it to score new students.

    The rules cover every premise observed in the cohort, including cases where no standard rule fires.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/rule_model"
    save_rule_model(
        spark,
        RuleModel.fit(read_table(spark, data_dir, "students"), pass_mark),
        model_path,
    )
    advised = load_rule_model(spark, model_path).advise(
        read_table(spark, data_dir, "new_students")
    )
    return advised.select("student_id", *DECISION_COLUMNS, "top_rule")

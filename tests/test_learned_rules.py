"""Tests for rule learning, using cohorts small enough to verify by hand."""

import pytest

from cohortwise import standard
from cohortwise.operators.advice import advise
from cohortwise.operators.rule_learning import RuleModel
from cohortwise.plans.learned_rules import learn_rules
from cohortwise.sources.models import load_rule_model
from cohortwise.sources.tables import read_table
from tests.odd_tables import STUDENTS_SCHEMA, make_student
from tests.support import table, write_tables


def make_graded_student(
    student_id: int, early_grade: int, final_grade: int | None, studytime: int = 1
) -> dict:
    return make_student(
        student_id,
        g1=early_grade,
        g2=early_grade,
        g3=final_grade,
        absences=0,
        studytime=studytime,
    )


def test_learns_certainty_factors_and_handles_ties_and_unmatched_students(
    spark, tmp_path
):
    grade_pairs = [
        (4, 3),
        (4, 9),
        (4, 9),
        (4, 10),
        (4, None),
        (18, 19),
        (12, 5),
        (12, 15),
    ]
    cohort = table(
        STUDENTS_SCHEMA,
        [
            make_graded_student(student_id, *grades)
            for student_id, grades in enumerate(grade_pairs)
        ],
    )
    intake = table(
        STUDENTS_SCHEMA,
        [
            make_graded_student(1, 4, 20),
            make_graded_student(2, 15, 0),
            make_graded_student(3, 12, None),
            make_graded_student(4, 4, None, studytime=4),
        ],
    )
    data_dir = write_tables(tmp_path, students=cohort, new_students=intake)

    advice = (
        learn_rules(spark, data_dir, f"{tmp_path}/out").orderBy("student_id").collect()
    )
    assert advice == [
        (1, 0.5, 0, standard.URGENT_DECISION, True, "low,high,low"),
        (2, 0, pytest.approx(0.5), standard.NORMAL_DECISION, True, "high,high,low"),
        (3, 0, 0, standard.URGENT_DECISION, False, None),
        (4, 0, 0, standard.URGENT_DECISION, False, None),
    ]
    assert load_rule_model(spark, f"{tmp_path}/out/rule_model").rules == [
        ("high,high,low", standard.NORMAL, 1, 0, 1),
        ("low,high,low", standard.URGENT, 0.5, 3, 1),
        ("medium,high,low", standard.URGENT, 0, 1, 1),
    ]


def test_learns_no_rules_without_final_grades(spark):
    students = spark.createDataFrame(
        table(STUDENTS_SCHEMA, [make_graded_student(1, 4, None)])
    )
    advice = RuleModel.fit(students).advise(students.drop("g3"))
    assert advice.select("has_evidence", "top_rule").collect() == [(False, None)]


def test_learned_rules_outperform_standard_rules_on_coverage_and_accuracy(
    spark, sample_dir
):
    students, intake = (
        read_table(spark, sample_dir, name) for name in ("students", "new_students")
    )
    model = RuleModel.fit(students)
    metric_exprs = [
        "avg(int(has_evidence))",
        "avg(int((outcome != 'normal') = (g3 < 10)))",
    ]
    learned_metrics = model.advise(intake).selectExpr(*metric_exprs).first()
    baseline_metrics = (
        advise(intake, model.statistics).selectExpr(*metric_exprs).first()
    )
    assert learned_metrics[0] > 0.95 > baseline_metrics[0] and learned_metrics[1] > max(
        baseline_metrics[1], 0.75
    )
    assert (
        "Exchange"
        not in model.advise(intake)._jdf.queryExecution().executedPlan().toString()
    )

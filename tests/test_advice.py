"""Tests for the standard advice rules: worked examples, input errors and query plans."""

import pytest

from cohortwise import limits, standard
from cohortwise.errors import EmptyCohortError, EmptyFeatureError, MissingColumnsError
from cohortwise.functions.numbers import parse_number
from cohortwise.operators.advice import (
    advise,
    fired_rules,
    student_report_expr,
    build_rule_trace,
)
from cohortwise.operators.features import CohortStatistics, fit_statistics
from cohortwise.plans.advice import advise_cohort
from cohortwise.plans.prototypes import cluster_assign
from cohortwise.plans.reports import school_worklists
from cohortwise.workspace import create_local_df
from tests.odd_tables import NUMERIC_STRINGS, UNPARSEABLE_NUMBERS

SCORING_SCHEMA = (
    "student_id bigint, studytime int, absences int, g1 int, g2 int, g3 int"
)

# student_id -> (grade sum, absences, study time, fired rules, urgent certainty, normal certainty)
WORKED_EXAMPLES = {
    7: (35, 0, 2, "", 0, 0),
    25: (27, 2, 3, "R2,R5", 0.07125, 0),
    48: (58, 4, 4, "R4,R8", 0, 0.7125),
    75: (34, 54, 2, "R3,R7", 0, 0.38148),
    99: (39, 6, 1, "", 0, 0),
    184: (26, 56, 2, "R1,R2,R3,R5,R7", 0.240667, 0.240833),
    277: (28, 75, 2, "R1,R2,R3,R5,R7", 0.120333, 0.337167),
    308: (25, 38, 1, "R1,R2,R3,R5,R7", 0.01444, 0.01156),
    316: (35, 40, 3, "R3,R6,R7", 0.0612, 0.0578),
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, studytime, absences, grade_sum, 0, 0)
        for n, (grade_sum, absences, studytime, *_) in WORKED_EXAMPLES.items()
    ]
    students = create_local_df(spark, rows, SCORING_SCHEMA)
    return advise(students, fit_statistics(students))


def test_advice_matches_worked_examples(examples):
    for row in examples.selectExpr("*", f"{fired_rules()} AS fired").collect():
        *_, expected_rules, urgent_cv, normal_cv = WORKED_EXAMPLES[row.student_id]
        assert row.fired == expected_rules
        assert (row.urgent_cv, row.normal_cv) == pytest.approx(
            (urgent_cv, normal_cv), abs=1e-6
        )
        assert (row.decision == standard.URGENT_DECISION) == (urgent_cv >= normal_cv)
        assert row.has_evidence == bool(expected_rules)


def test_arithmetic_evaluates_left_to_right_in_double_precision(examples):
    student = examples.where("student_id = 25")
    row = student.first()
    assert (row.gpa_norm, row.attendance_norm) == (0.45, 0.9840000000000001)
    assert (row.gpa_low, row.gpa_medium) == (0.19999999999999996, 0.40000000000000013)
    assert row.urgent_cv == row.union_method == 0.07124999999999976
    fired_rows = (
        build_rule_trace(student, [])
        .where("fired")
        .select("rule_id", "fv", "cv")
        .collect()
    )
    assert sorted(map(tuple, fired_rows)) == [
        ("R2", 0.0833, 0.075),
        ("R5", 0.075, 0.0712),
    ]


def test_student_report_explains_decision(examples):
    reports = dict(examples.selectExpr("student_id", student_report_expr()).collect())
    assert reports[48].splitlines() == [
        "Student 48",
        "Features: gpa 3.867, attendance 96.800, workload 4.000",
        "Inputs: gpa 0.967, attendance 0.968, workload 1.000",
        "Degrees: gpa_high 1.000, attendance_high 1.000, workload_high 1.000",
        "R4 High grades with high attendance mean low risk: fv 1.000, cf 0.95, cv 0.950",
        "R8 Low risk calls for normal monitoring: fv 0.950, cf 0.75, cv 0.712",
        "Certainties: urgent_cv 0.000, normal_cv 0.712, maximum_method 0.712, union_method 0.712",
        "Decision: Normal academic monitoring",
    ]
    assert reports[7].endswith(
        "Urgent academic intervention (by default, as no rule fired)"
    )


@pytest.mark.parametrize("summary_rows", [1000, 0], ids=["local", "distributed"])
def test_medians_interpolate_and_ignore_non_finite_values(
    spark, set_limit, summary_rows
):
    set_limit(limits.SUMMARY_ROWS, summary_rows)
    rows = [(value, "0", "15", "15", "15") for value in ("1", "2", "3", "10", "inf")]
    rows.append((None, "-1e308", "1e308", "1e308", "1"))
    students = create_local_df(
        spark,
        rows,
        "studytime string, absences string, G1 string, G2 string, G3 string",
    )
    assert fit_statistics(students) == CohortStatistics(1.0, 3.0, 100.0, 2.5)


def test_invalid_cohorts_raise_specific_errors(spark):
    with pytest.raises(EmptyCohortError):
        fit_statistics(create_local_df(spark, [], SCORING_SCHEMA))
    with pytest.raises(MissingColumnsError, match="absences, g3"):
        fit_statistics(
            create_local_df(spark, [(1, 2, 3, 4, 5, 6)], SCORING_SCHEMA).drop(
                "absences", "g3"
            )
        )
    with pytest.raises(EmptyFeatureError, match="gpa, workload"):
        fit_statistics(
            create_local_df(
                spark,
                [(1, None, 3, None, 5, 6), (2, None, 3, 4, 5, None)],
                SCORING_SCHEMA,
            )
        )


def test_parse_number_handles_valid_and_invalid_strings(spark):
    raw_df = create_local_df(
        spark,
        [(value,) for value in NUMERIC_STRINGS + UNPARSEABLE_NUMBERS],
        "typed string",
    )
    parsed = [row[0] for row in raw_df.selectExpr(parse_number("typed")).collect()]
    assert parsed == [12, 12, 12, 12, 0.5, 10, 0, 1e308, -1e308, None] + [None] * len(
        UNPARSEABLE_NUMBERS
    )


@pytest.mark.parametrize("job", [advise_cohort, cluster_assign])
def test_scoring_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys, job):
    job(spark, sample_dir).where("student_id = 25").explain("formatted")
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert "EqualTo(student_id,25)" in plan


def test_cluster_assign_plan_has_no_join_even_with_free_text(spark, odd_dir, capsys):
    cluster_assign(spark, odd_dir).explain("formatted")
    assert "Join" not in capsys.readouterr().out


def test_filters_on_advice_columns_compile(spark, sample_dir):
    advice_df = advise_cohort(spark, sample_dir)
    urgent_df = advice_df.dropna().where(
        "has_evidence AND decision LIKE 'Urgent%' AND union_method > 0"
    )
    assert urgent_df.count() == sum(
        0 < row.urgent_cv >= row.normal_cv for row in advice_df.collect()
    )


def test_advice_reads_only_scoring_columns(spark, sample_dir, capsys):
    advise_cohort(spark, sample_dir).explain("formatted")
    assert (
        f"struct<{SCORING_SCHEMA.replace(', ', ',').replace(' ', ':')}>"
        in capsys.readouterr().out
    )


def test_worklists_partition_by_school_and_overwrite_previous_output(
    spark, sample_dir, odd_dir, tmp_path
):
    school_worklists(spark, sample_dir, str(tmp_path))
    school_count = (
        school_worklists(spark, odd_dir, str(tmp_path))
        .select("school")
        .distinct()
        .count()
    )
    assert (
        len({path.name.lower() for path in tmp_path.glob("worklists/worklist=*")})
        == school_count
        == 6
    )

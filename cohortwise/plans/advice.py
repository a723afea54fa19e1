"""Per-student advice jobs using the standard rules, from feature derivation to explanation.

Each job scans the five scoring columns once to compute the cohort's statistics. Scoring is then a
projection: student rows are shuffled only when they must be joined to another table.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwise import standard
from cohortwise.functions.sql import extend, explode_rows, text
from cohortwise.operators import advice
from cohortwise.operators.advice import (
    ADVICE_COLUMNS,
    CONCLUSION_COLUMNS,
    DECISION_COLUMNS,
    advise,
)
from cohortwise.operators.features import (
    FEATURES,
    INPUT_COLUMNS,
    SCORING_COLUMNS,
    fit_statistics,
    with_group_statistics,
)
from cohortwise.plans.inputs import load_advised_cohort
from cohortwise.sources.models import load_statistics, save_statistics
from cohortwise.sources.tables import read_table
from cohortwise.workspace import resolve_output_dir


def advise_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each student as needing urgent intervention or normal monitoring."""
    certainty_columns = standard.EXPORTED_METRICS.values()
    columns = ["student_id", *FEATURES, *certainty_columns, "decision", "has_evidence"]
    return load_advised_cohort(spark, data_dir).selectExpr(*columns)


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive grade average, attendance and workload, flagging values imputed with the median."""
    imputation_flags = (f"{name}_filled" for name in FEATURES)
    return load_advised_cohort(spark, data_dir).selectExpr(
        "student_id", *FEATURES, *imputation_flags
    )


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the three features to [0, 1] using their fixed ranges."""
    return load_advised_cohort(spark, data_dir).selectExpr(
        "student_id", *INPUT_COLUMNS.values()
    )


def fuzzify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's membership degrees in the nine standard fuzzy sets."""
    return load_advised_cohort(spark, data_dir).selectExpr(
        "student_id", *standard.MEMBERSHIPS
    )


def membership_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the nine standard membership degrees to one row per student and fuzzy set, including zeros."""
    return advice.unpivot_memberships(
        load_advised_cohort(spark, data_dir), ["student_id"]
    )


def forward_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the certainty of every intermediate and final conclusion of the standard rules."""
    return load_advised_cohort(spark, data_dir).selectExpr(
        "student_id",
        "risk_high",
        "risk_moderate",
        "risk_low",
        "urgent_cv AS urgent_intervention",
        "normal_cv AS normal_intervention",
    )


def rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one trace row per student and standard rule, whether or not the rule fired."""
    return advice.build_rule_trace(
        load_advised_cohort(spark, data_dir), ["student_id"]
    ).drop("description")


def decision_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final rule, risk rule and limiting membership for each decision that has evidence."""
    explained = advice.with_explanation(
        load_advised_cohort(spark, data_dir).where("has_evidence")
    )
    columns = [
        "student_id",
        "decision",
        "final_rule",
        "risk_rule",
        "limiting_fact",
        "certainty",
    ]
    return explained.select(*columns)


def student_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each student's features, membership degrees, fired rules and decision as a text report for staff."""
    return load_advised_cohort(spark, data_dir).selectExpr(
        "student_id", f"{advice.student_report_expr()} AS report"
    )


def conclusion_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each student's fired conclusions to the standard concept hierarchy."""
    rows = []
    for conclusion, column in CONCLUSION_COLUMNS.items():
        concept = standard.CONCEPT_ALIASES.get(conclusion, conclusion)
        rows.append(
            {
                "conclusion": text(conclusion),
                "certainty": column,
                "concept": text(concept),
                "parent": text(standard.CONCEPT_PARENTS[concept]),
                "relation": text(standard.CONCEPT_RELATION),
            }
        )
    return explode_rows(
        load_advised_cohort(spark, data_dir), ["student_id"], rows
    ).where("certainty > 0")


def advise_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score advice requests for individual students; ``found`` is false for an unknown student ID."""
    students = read_table(spark, data_dir, "students")
    requests = read_table(spark, data_dir, "advice_requests").select(
        "request_id", "student_id"
    )
    scored_requests = advice.score_requests(
        requests, students, fit_statistics(students)
    )
    columns = (
        f"if(found, {name}, NULL) AS {name}"
        for name in (*INPUT_COLUMNS.values(), *DECISION_COLUMNS)
    )
    return scored_requests.selectExpr("request_id", "student_id", "found", *columns)


def advise_new_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new students using the statistics saved from the original cohort.

    ``beyond_fit`` flags students whose absences exceed that cohort's maximum.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/cohort_statistics"
    save_statistics(
        spark, fit_statistics(read_table(spark, data_dir, "students")), path
    )
    advised = advise(
        read_table(spark, data_dir, "new_students"), load_statistics(spark, path)
    )
    beyond_fit_expr = "(absences > max_absences) IS TRUE AS beyond_fit"
    return advised.selectExpr("student_id", *ADVICE_COLUMNS, beyond_fit_expr)


def advise_within_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score students using per-school statistics; ``differs`` flags disagreement with the cohort-wide decision."""
    students = read_table(spark, data_dir, "students")
    statistics = fit_statistics(students)
    school_advice = advise(with_group_statistics(students, "school", statistics))
    school_advice_struct = f"struct({', '.join(ADVICE_COLUMNS)}) AS local"
    combined_advice = advise(
        school_advice.selectExpr(
            "student_id", "school", school_advice_struct, *SCORING_COLUMNS
        ),
        statistics,
    )
    compared = extend(combined_advice, differs="local.decision != decision")
    return compared.select("student_id", "school", "local.*", "differs")

"""DuckDB SQL for the standard advice, implemented independently of the Spark expressions."""


def _finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


_GPA = _finite_or_null("(g1::DOUBLE + g2 + g3) / 3 / 5")
EARLY_GPA = _finite_or_null("(g1::DOUBLE + g2) / 2 / 5")
_ATTENDANCE = _finite_or_null("100 - absences / m * 60")


def _falling_membership(x: str, a: float, b: float) -> str:
    slope = f"({b}e0 - {x}) / ({b}e0 - {a}e0)"
    return f"CASE WHEN {x} <= {a}e0 THEN 1 WHEN {x} >= {b}e0 THEN 0 ELSE {slope} END"


def _rising_membership(x: str, a: float, b: float) -> str:
    slope = f"({x} - {a}e0) / ({b}e0 - {a}e0)"
    return f"CASE WHEN {x} <= {a}e0 THEN 0 WHEN {x} >= {b}e0 THEN 1 ELSE {slope} END"


def _triangular_membership(x: str, a: float, b: float, c: float) -> str:
    return f"least({_rising_membership(x, a, b)}, {_falling_membership(x, b, c)})"


def statistics(source: str = "students", by: str = "0", gpa: str = _GPA) -> str:
    """Build a subquery for the maximum absences ``m`` and the three feature medians per ``cohort``."""
    return f"""(
        SELECT cohort, max(m) AS m, median({gpa}) AS median_gpa,
               median({_ATTENDANCE}) AS median_attendance,
               median(studytime::DOUBLE) AS median_workload
        FROM (SELECT *, {by} AS cohort,
                     greatest(max(absences) OVER (PARTITION BY cohort), 1)::DOUBLE AS m
              FROM {source})
        GROUP BY cohort)"""


def advice_subquery(
    source: str = "students",
    fitted: str = f", {statistics()}",
    factor: str = "1",
    gpa: str = _GPA,
) -> str:
    """Build a subquery that computes the advice for ``source``.

    ``fitted`` is the clause that joins ``source`` to its statistics. ``factor`` scales the certainty
    factors and may contain a ``{rule}`` placeholder for the rule ID.
    """
    rule_definitions = {
        "R1": ("least(gpa_low, attendance_low)", 0.95),
        "R2": ("least(gpa_low, greatest(attendance_low, workload_high))", 0.9),
        "R3": ("least(gpa_medium, attendance_low)", 0.85),
        "R4": ("least(gpa_high, attendance_high)", 0.95),
        "R5": ("risk_high", 0.95),
        "R6": ("least(risk_moderate, workload_high)", 0.9),
        "R7": ("risk_moderate", 0.85),
        "R8": ("risk_low", 0.75),
    }
    rule_exprs = [
        f"{premise} AS {rule}_fv, {cf}e0 * {factor.format(rule=rule)} AS {rule}_cf, "
        f"{rule}_fv * {rule}_cf AS {rule}"
        for rule, (premise, cf) in rule_definitions.items()
    ]
    return f"""(
        WITH features AS (
            SELECT *, coalesce({gpa}, median_gpa) AS gpa,
                   coalesce({_ATTENDANCE}, median_attendance) AS attendance,
                   coalesce(studytime::DOUBLE, median_workload) AS workload
            FROM {source} {fitted}
        ), inputs AS (
            SELECT *, least(greatest(gpa / 4, 0), 1) AS gpa_norm,
                   least(greatest(attendance / 100, 0), 1) AS attendance_norm,
                   least(greatest((workload - 1) / 3, 0), 1) AS workload_norm
            FROM features
        ), degrees AS (
            SELECT *, {_falling_membership("gpa_norm", 0.25, 0.5)} AS gpa_low,
                   {_triangular_membership("gpa_norm", 0.35, 0.6, 0.8)} AS gpa_medium,
                   {_rising_membership("gpa_norm", 0.65, 0.85)} AS gpa_high,
                   {_falling_membership("attendance_norm", 0.45, 0.7)} AS attendance_low,
                   {_triangular_membership("attendance_norm", 0.55, 0.75, 0.9)} AS attendance_medium,
                   {_rising_membership("attendance_norm", 0.8, 0.95)} AS attendance_high,
                   {_falling_membership("workload_norm", 0.25, 0.5)} AS workload_low,
                   {_triangular_membership("workload_norm", 0.35, 0.6, 0.8)} AS workload_medium,
                   {_rising_membership("workload_norm", 0.65, 0.85)} AS workload_high
            FROM inputs
        ), risks AS (
            SELECT *, {", ".join(rule_exprs[:4])},
                   greatest(R1, R2) AS risk_high, R3 AS risk_moderate, R4 AS risk_low
            FROM degrees
        ), finals AS (
            SELECT *, {", ".join(rule_exprs[4:])},
                   greatest(R5, R6) AS urgent_cv, greatest(R7, R8) AS normal_cv
            FROM risks
        )
        SELECT *, greatest(urgent_cv, normal_cv) AS maximum_method,
               urgent_cv + normal_cv - urgent_cv * normal_cv AS union_method,
               CASE WHEN urgent_cv >= normal_cv THEN 'Urgent academic intervention'
                    ELSE 'Normal academic monitoring' END AS decision,
               maximum_method > 0 AS has_evidence,
               CASE WHEN NOT has_evidence THEN 'no_evidence'
                    WHEN urgent_cv >= normal_cv THEN 'urgent' ELSE 'normal' END AS outcome
        FROM finals)"""


ADVICE_SUBQUERY = advice_subquery()
ADVICE_COLUMNS = (
    "gpa, attendance, workload, urgent_cv, normal_cv, decision, has_evidence"
)

# One row per student and rule, unrounded.
RULE_VALUES = f"""(
    SELECT student_id, school, 'R' || step AS rule_id, step::INT AS step,
           [R1_fv, R2_fv, R3_fv, R4_fv, R5_fv, R6_fv, R7_fv, R8_fv][step] AS fv,
           [R1_cf, R2_cf, R3_cf, R4_cf, R5_cf, R6_cf, R7_cf, R8_cf][step] AS cf,
           [R1, R2, R3, R4, R5, R6, R7, R8][step] AS cv,
           ['AcademicRiskHigh', 'AcademicRiskHigh', 'AcademicRiskModerate', 'AcademicRiskLow',
            'UrgentIntervention', 'UrgentIntervention', 'NormalIntervention',
            'NormalIntervention'][step] AS conclusion
    FROM {ADVICE_SUBQUERY}, range(1, 9) AS steps(step))"""

ADVISE_COHORT = f"""
    SELECT student_id, gpa, attendance, workload, urgent_cv, normal_cv, maximum_method,
           union_method, decision, has_evidence
    FROM {ADVICE_SUBQUERY}"""

DOMAIN_FEATURES = f"""
    SELECT student_id, gpa, attendance, workload, g1 IS NULL OR g2 IS NULL OR g3 IS NULL AS gpa_filled,
           absences IS NULL AS attendance_filled, studytime IS NULL AS workload_filled
    FROM {ADVICE_SUBQUERY}"""

NORMALIZE_FEATURES = f"SELECT student_id, gpa_norm, attendance_norm, workload_norm FROM {ADVICE_SUBQUERY}"

FUZZIFY = f"""
    SELECT student_id, gpa_low, gpa_medium, gpa_high, attendance_low, attendance_medium,
           attendance_high, workload_low, workload_medium, workload_high
    FROM {ADVICE_SUBQUERY}"""

MEMBERSHIP_ROWS = f"""
    FROM (UNPIVOT ({FUZZIFY}) ON COLUMNS(* EXCLUDE (student_id)) INTO NAME membership VALUE degree)"""

FORWARD_CHAIN = f"""
    SELECT student_id, risk_high, risk_moderate, risk_low, urgent_cv AS urgent_intervention,
           normal_cv AS normal_intervention
    FROM {ADVICE_SUBQUERY}"""

RULE_TRACE = f"""
    SELECT student_id, rule_id, step, round_even(fv * 1e4, 0) / 1e4 AS fv, cf,
           round_even(t.cv * 1e4, 0) / 1e4 AS cv, t.cv > 0 AS fired, conclusion,
           if(step <= 4, 'intermediate', 'final') AS conclusion_type
    FROM {RULE_VALUES} t"""

DECISION_EXPLANATION = f"""
    WITH chosen AS (
        SELECT *,
               CASE WHEN outcome = 'urgent'
                    THEN if(R5 > 0 AND round(R5, 9) >= round(R6, 9), 'R5', 'R6')
                    ELSE if(R7 > 0 AND round(R7, 9) >= round(R8, 9), 'R7', 'R8') END AS final_rule,
               CASE final_rule WHEN 'R5' THEN if(R1 > 0 AND round(R1, 9) >= round(R2, 9), 'R1', 'R2')
                    WHEN 'R8' THEN 'R4' ELSE 'R3' END AS risk_rule
        FROM {ADVICE_SUBQUERY} WHERE has_evidence)
    SELECT student_id, decision, final_rule, risk_rule,
           CASE risk_rule
               WHEN 'R1' THEN if(round(gpa_low, 9) = round(R1_fv, 9), 'gpa_low', 'attendance_low')
               WHEN 'R2' THEN CASE round(R2_fv, 9) WHEN round(gpa_low, 9) THEN 'gpa_low'
                   WHEN round(attendance_low, 9) THEN 'attendance_low' ELSE 'workload_high' END
               WHEN 'R3' THEN
                   if(round(gpa_medium, 9) = round(R3_fv, 9), 'gpa_medium', 'attendance_low')
               ELSE if(round(gpa_high, 9) = round(R4_fv, 9), 'gpa_high', 'attendance_high')
           END AS limiting_fact,
           CASE final_rule WHEN 'R5' THEN R5 WHEN 'R6' THEN R6 WHEN 'R7' THEN R7 ELSE R8
           END AS certainty
    FROM chosen"""

CONCLUSION_CONCEPTS = f"""
    SELECT student_id, conclusion,
           [risk_high, risk_moderate, risk_low, urgent_cv, normal_cv][place] AS certainty,
           concept, parent, 'is-a' AS relation
    FROM {ADVICE_SUBQUERY}, (VALUES
        (1, 'AcademicRiskHigh', 'HighRisk', 'AcademicRisk'),
        (2, 'AcademicRiskModerate', 'ModerateRisk', 'AcademicRisk'),
        (3, 'AcademicRiskLow', 'LowRisk', 'AcademicRisk'),
        (4, 'UrgentIntervention', 'UrgentIntervention', 'Intervention'),
        (5, 'NormalIntervention', 'NormalIntervention', 'Intervention')
    ) AS tree(place, conclusion, concept, parent)
    WHERE certainty > 0"""

ADVISE_REQUESTS = f"""
    SELECT request_id, r.student_id, a.student_id IS NOT NULL AS found, gpa_norm, attendance_norm,
           workload_norm, urgent_cv, normal_cv, decision, has_evidence
    FROM (SELECT DISTINCT * FROM advice_requests) r
    LEFT JOIN {ADVICE_SUBQUERY} a ON a.student_id = r.student_id"""

ADVISE_NEW_STUDENTS = f"""
    SELECT student_id, {ADVICE_COLUMNS}, coalesce(absences > m, false) AS beyond_fit
    FROM {advice_subquery("new_students")}"""

_SCHOOL_STATISTICS_JOIN = f"""
    JOIN (SELECT own.cohort, own.m, coalesce(own.median_gpa, everyone.median_gpa) AS median_gpa,
                 coalesce(own.median_attendance, everyone.median_attendance) AS median_attendance,
                 coalesce(own.median_workload, everyone.median_workload) AS median_workload
          FROM {statistics(by="school")} own, {statistics()} everyone)
    ON cohort IS NOT DISTINCT FROM school"""

ADVISE_WITHIN_SCHOOL = f"""
    SELECT student_id, school, {ADVICE_COLUMNS}, decision != cohort_decision AS differs
    FROM {advice_subquery(fitted=_SCHOOL_STATISTICS_JOIN)}
    JOIN (SELECT student_id, decision AS cohort_decision FROM {ADVICE_SUBQUERY}) USING (student_id)"""

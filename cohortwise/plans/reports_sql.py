"""DuckDB SQL queries for the reports based on the standard advice."""

from cohortwise.plans.advice_sql import (
    ADVICE_SUBQUERY,
    MEMBERSHIP_ROWS,
    RULE_VALUES,
    advice_subquery,
)


def interpretation_subquery(source: str, group_key: str) -> str:
    """Build a subquery returning each group's size, unrounded means and interpretation label."""
    return f"""(
        SELECT {group_key}, student_count, gpa, attendance, workload,
               CASE (g * count(*) OVER () >= sum(g) OVER ())::INT
                  + (a * count(*) OVER () >= sum(a) OVER ())::INT
                   WHEN 0 THEN 'At-risk / needs academic support'
                   WHEN 1 THEN 'Mixed-performance / monitor'
                   ELSE 'Higher-performing / stable' END AS interpretation
        FROM (SELECT {group_key}, count(*) AS student_count, avg(s.gpa) AS gpa,
                     avg(s.attendance) AS attendance, avg(s.workload) AS workload,
                     round_even(avg(s.gpa) * 100, 0)::BIGINT AS g,
                     round_even(avg(s.attendance) * 100, 0)::BIGINT AS a
              FROM {source} s WHERE {group_key} IS NOT NULL GROUP BY {group_key}))"""


SCHOOL_INTERPRETATION = (
    f"SELECT * FROM {interpretation_subquery(ADVICE_SUBQUERY, 'school')}"
)

_CASELOAD_AGGREGATES = """count(*) AS student_count, count(*) FILTER (outcome = 'urgent') AS urgent_count,
    count(*) FILTER (outcome = 'normal') AS normal_count,
    count(*) FILTER (outcome = 'no_evidence') AS no_evidence_count,
    urgent_count / student_count AS urgent_share,
    avg(urgent_cv) FILTER (outcome = 'urgent') AS mean_urgent_cv"""

SCHOOL_DECISION_REPORT = f"""
    SELECT school, false AS is_total, {_CASELOAD_AGGREGATES} FROM {ADVICE_SUBQUERY} GROUP BY school
    UNION ALL SELECT NULL, true, {_CASELOAD_AGGREGATES} FROM {ADVICE_SUBQUERY}"""

SCHOOL_WORKLISTS = f"""
    SELECT school,
           row_number() OVER (PARTITION BY school
               ORDER BY round(urgent_cv, 9) DESC, round(gpa, 9), student_id)::INT AS list_rank,
           student_id, gpa, attendance, urgent_cv
    FROM {ADVICE_SUBQUERY} WHERE outcome = 'urgent' QUALIFY list_rank <= 25"""

URGENCY_RANK = f"""
    SELECT student_id, urgent_cv, rank() OVER by_certainty AS urgency_rank,
           row_number() OVER (ORDER BY round(urgent_cv, 9) DESC, student_id) AS queue_no,
           cume_dist() OVER by_certainty AS top_share
    FROM {ADVICE_SUBQUERY} WHERE outcome = 'urgent'
    WINDOW by_certainty AS (ORDER BY round(urgent_cv, 9) DESC)"""

DECISION_BY_BACKGROUND = f"""
    SELECT column_name, category, count(*) AS student_count,
           count(*) FILTER (outcome = 'urgent') AS urgent_count,
           count(*) FILTER (outcome = 'no_evidence') AS no_evidence_count,
           urgent_count / student_count AS urgent_share,
           urgent_share / nullif(max(overall), 0) AS share_ratio
    FROM (SELECT outcome,
                 unnest(['sex', 'address', 'famsize', 'pstatus', 'guardian', 'schoolsup',
                         'internet']) AS column_name,
                 unnest([sex, address, famsize, pstatus, guardian, schoolsup, internet]) AS category
          FROM {ADVICE_SUBQUERY}),
         (SELECT avg((outcome = 'urgent')::INT) AS overall FROM {ADVICE_SUBQUERY})
    GROUP BY column_name, category"""

RULE_COVERAGE = f"""
    SELECT school, rule_id, count(*) AS student_count, count(*) FILTER (cv > 0) AS fired_count,
           fired_count / student_count AS fired_share, avg(cv) FILTER (cv > 0) AS mean_cv,
           max(cv) FILTER (cv > 0) AS max_cv
    FROM {RULE_VALUES} GROUP BY school, rule_id"""

_WEAKENED_RULES = """students, (SELECT 'R' || range AS rule_id FROM range(1, 9)),
    (VALUES ('removed', 0e0), ('halved', 0.5e0)) AS scenarios(scenario, kept)"""

RULE_SENSITIVITY = f"""
    SELECT rule_id, scenario,
           count(*) FILTER (o.outcome = 'normal' AND n.outcome != 'normal') AS to_urgent,
           count(*) FILTER (o.outcome != 'normal' AND n.outcome = 'normal') AS to_normal,
           count(*) FILTER (o.has_evidence AND NOT n.has_evidence) AS evidence_lost,
           avg(n.urgent_cv) AS mean_urgent_cv, avg(n.normal_cv) AS mean_normal_cv
    FROM {advice_subquery(_WEAKENED_RULES, factor="if(rule_id = '{rule}', kept, 1)")} n
    JOIN {ADVICE_SUBQUERY} o USING (student_id)
    GROUP BY rule_id, scenario"""


def _term(feature: str) -> str:
    degrees = f"[round({feature}_low, 9), round({feature}_medium, 9), round({feature}_high, 9)]"
    return f"['low', 'medium', 'high'][list_position({degrees}, list_max({degrees}))] AS {feature}_term"


EVIDENCE_GAPS = f"""
    SELECT {_term("gpa")}, {_term("attendance")}, {_term("workload")}, count(*) AS student_count,
           count(*) FILTER (NOT has_evidence) AS no_evidence_count,
           no_evidence_count / student_count AS no_evidence_share
    FROM {ADVICE_SUBQUERY} GROUP BY 1, 2, 3"""

_WHAT_IF_STUDENTS = """(
    SELECT 'half_absences' AS scenario, * REPLACE (absences / 2 AS absences) FROM students
    UNION ALL SELECT 'grades_plus_2', * REPLACE (g1 + 2e0 AS g1, g2 + 2e0 AS g2, g3 + 2e0 AS g3)
    FROM students
    UNION ALL SELECT 'less_study', * REPLACE (studytime - 1e0 AS studytime) FROM students)"""

WHAT_IF_DECISIONS = f"""
    SELECT scenario, o.outcome AS old_outcome, n.outcome AS new_outcome, count(*) AS student_count
    FROM {advice_subquery(_WHAT_IF_STUDENTS)} n JOIN {ADVICE_SUBQUERY} o USING (student_id) GROUP BY ALL"""

INFERENCE_NETWORK = f"""
    WITH degrees AS ({MEMBERSHIP_ROWS}), facts AS (
        SELECT membership AS source, degree AS value FROM degrees
        UNION ALL SELECT conclusion, max(cv) FROM {RULE_VALUES} GROUP BY student_id, conclusion
    ), premises AS (
        SELECT target, unnest(names) AS source FROM (VALUES
            ('R1', ['gpa_low', 'attendance_low']), ('R2', ['gpa_low', 'attendance_low', 'workload_high']),
            ('R3', ['gpa_medium', 'attendance_low']), ('R4', ['gpa_high', 'attendance_high']),
            ('R5', ['AcademicRiskHigh']), ('R6', ['AcademicRiskModerate', 'workload_high']),
            ('R7', ['AcademicRiskModerate']), ('R8', ['AcademicRiskLow'])) AS rules(target, names))
    SELECT source, target, count(*) FILTER (value > 0) AS student_count,
           avg(value) FILTER (value > 0) AS mean_value
    FROM (SELECT source, target, value FROM facts JOIN premises USING (source)
          UNION ALL SELECT rule_id, conclusion, cv FROM {RULE_VALUES})
    GROUP BY ALL"""

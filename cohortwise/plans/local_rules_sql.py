"""DuckDB SQL queries for local fuzzy sets and the tutoring rules.

Rule bases stored as text have no SQL equivalent; the tests evaluate them row by row.
"""

from cohortwise.plans.advice_sql import ADVICE_SUBQUERY

CUSTOM_FUZZIFY = f"""
    SELECT student_id, set_name,
           CASE shape
               WHEN 'left' THEN
                   CASE WHEN x <= a THEN 1 WHEN x >= b THEN 0 ELSE (b - x) / (b - a) END
               WHEN 'right' THEN
                   CASE WHEN x <= a THEN 0 WHEN x >= b THEN 1 ELSE (x - a) / (b - a) END
               ELSE CASE WHEN x <= a OR x >= c THEN 0 WHEN x = b THEN 1
                         WHEN x < b THEN (x - a) / (b - a) ELSE (c - x) / (c - b) END
           END AS degree
    FROM (SELECT student_id, unnest(['gpa', 'attendance', 'workload']) AS input_name,
                 unnest([gpa_norm, attendance_norm, workload_norm]) AS x
          FROM {ADVICE_SUBQUERY})
    JOIN fuzzy_sets USING (input_name)
    WHERE isfinite(a) AND isfinite(b)
      AND (shape IN ('left', 'right') OR shape = 'triangle' AND isfinite(c))"""


def _rule_certainty_expr(premise: str, certainty_factor: float) -> str:
    return f"least(greatest(coalesce({premise}, 0), 0), 1) * {certainty_factor}e0"


_UNWELL_PREMISE = (
    "CASE WHEN health IS NOT NULL THEN least(slipping * slipping, 1 - health / 5) END"
)

FUNCTION_PREMISE_RULES = f"""
    SELECT student_id,
           greatest({_rule_certainty_expr("(g1::DOUBLE - g2) / 5", 0.9)},
                    {_rule_certainty_expr("(g2::DOUBLE - g3) / 5", 0.8)}) AS slipping,
           {_rule_certainty_expr("failures / 3", 0.7)} AS repeating,
           greatest({_rule_certainty_expr(_UNWELL_PREMISE, 0.85)},
                    {_rule_certainty_expr("sqrt(slipping * repeating)", 0.9)}) AS struggling,
           {_rule_certainty_expr("least(struggling, 1 - repeating)", 0.95)} AS tutoring
    FROM students"""

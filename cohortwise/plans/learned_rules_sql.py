"""DuckDB SQL for learning rules and applying them to new students."""

from cohortwise.plans.advice_sql import EARLY_GPA, advice_subquery, statistics


def _premise_values_subquery(source: str) -> str:
    """Build a subquery of firing strengths, with one row per student and premise."""
    return f"""(
        SELECT student_id, g3,
               concat_ws(',', terms[cell // 9 + 1], terms[cell // 3 % 3 + 1], terms[cell % 3 + 1]) AS premise,
               least([gpa_low, gpa_medium, gpa_high][cell // 9 + 1],
                     [attendance_low, attendance_medium, attendance_high][cell // 3 % 3 + 1],
                     [workload_low, workload_medium, workload_high][cell % 3 + 1]) AS value
        FROM (SELECT *, ['low', 'medium', 'high'] AS terms, unnest(range(27)) AS cell
              FROM {advice_subquery(source, f", {statistics(gpa=EARLY_GPA)}", gpa=EARLY_GPA)}))"""


LEARN_RULES = f"""
    WITH rules AS (
        SELECT premise, fsum(if(g3 < 10, value, 0)) AS failing, fsum(if(g3 >= 10, value, 0)) AS passing,
               failing >= passing AS urgent, abs(failing - passing) / (failing + passing) AS cf
        FROM {_premise_values_subquery("students")} GROUP BY premise HAVING failing + passing > 0
    ), verdicts AS (
        SELECT student_id, coalesce(max(value * cf) FILTER (urgent), 0) AS urgent_cv,
               coalesce(max(value * cf) FILTER (NOT urgent), 0) AS normal_cv,
               first(premise ORDER BY round_even(value * cf * 1e9, 0) DESC NULLS LAST, premise) AS strongest
        FROM {_premise_values_subquery("new_students")} LEFT JOIN rules USING (premise) GROUP BY student_id
    )
    SELECT student_id, urgent_cv, normal_cv,
           if(urgent_cv >= normal_cv, 'Urgent academic intervention', 'Normal academic monitoring') AS decision,
           greatest(urgent_cv, normal_cv) > 0 AS has_evidence, if(has_evidence, strongest, NULL) AS top_rule
    FROM verdicts"""

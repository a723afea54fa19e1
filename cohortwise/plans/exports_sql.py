"""DuckDB SQL for the exported metrics and object-attribute-value triples."""

from cohortwise.plans.advice_sql import ADVICE_SUBQUERY

ADVICE_EXPORT = f"""
    SELECT student_id,
           unnest(['UrgentIntervention_CV', 'NormalIntervention_CV', 'Maximum_Method',
                   'Union_Method']) AS metric,
           unnest([urgent_cv, normal_cv, maximum_method, union_method]) AS metric_value
    FROM {ADVICE_SUBQUERY}"""

KNOWLEDGE_EXPORT = f"""
    SELECT student_id, 'Student' AS object_name,
           unnest(['GPA', 'Attendance', 'Workload']) AS attribute,
           unnest([gpa_norm, attendance_norm, workload_norm]) AS fact_value
    FROM {ADVICE_SUBQUERY}"""

"""DuckDB SQL for the expected output of the intake streams after all new students are processed."""

from cohortwise.plans.preparation_sql import encoded_subquery
from cohortwise.plans.profiles_sql import ALL_COLUMNS, cells, profile_subquery
from cohortwise.plans.prototypes_sql import assignment_ctes

STREAM_ASSIGN_CLUSTERS = f"""{assignment_ctes("new_students")}
    SELECT * FROM assigned
    JOIN (SELECT student_id, (count(*) - count(feature_no))::INT AS unseen_count
          FROM {encoded_subquery("new_students")} GROUP BY student_id) USING (student_id)"""

STREAM_PROFILE = f"""
    SELECT column_name, coalesce(null_count, 0) AS null_count, coalesce(non_null, 0) AS non_null,
           CASE WHEN is_text THEN coalesce(distinct_values, 0) END AS distinct_values,
           top, freq, mean, std, min_value, max_value
    FROM {ALL_COLUMNS} LEFT JOIN {profile_subquery(cells("new_students"), "column_name")} USING (column_name)"""

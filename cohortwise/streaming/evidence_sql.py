"""DuckDB reference query for the monthly evidence after all facts are processed."""

from cohortwise.plans.knowledge_sql import PROBABILISTIC_UNION, VALID_FACTS

STREAM_EVIDENCE = f"""
    SELECT student_id, date_trunc('month', observed_at)::DATE AS month_start, count(*) AS fact_count,
           max(degree) AS maximum_method, {PROBABILISTIC_UNION} AS union_method
    FROM {VALID_FACTS} WHERE observed_at IS NOT NULL GROUP BY student_id, month_start"""

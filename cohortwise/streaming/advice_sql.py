"""DuckDB reference queries for the advice streams' results after all input is processed."""

from cohortwise.plans.advice_sql import (
    ADVICE_COLUMNS,
    ADVICE_SUBQUERY,
    RULE_VALUES,
    advice_subquery,
)
from cohortwise.plans.changes_sql import LATEST_UPDATES, UPDATES

_SCORED = (
    f"(FROM {advice_subquery(UPDATES)} WHERE student_id IS NOT NULL AND NOT withdrawn)"
)

STREAM_ADVISE_UPDATES = f"SELECT update_id, student_id, {ADVICE_COLUMNS} FROM {_SCORED}"

STREAM_CURRENT_ADVICE = f"""
    SELECT student_id, update_id AS last_update_id, urgent_cv, normal_cv, decision, has_evidence
    FROM {advice_subquery(LATEST_UPDATES)} WHERE NOT withdrawn
    UNION ALL
    SELECT student_id, NULL, urgent_cv, normal_cv, decision, has_evidence
    FROM {ADVICE_SUBQUERY} ANTI JOIN student_updates USING (student_id)"""

STREAM_DAILY_DECISIONS = f"""
    SELECT changed_at::DATE AS change_date, school,
           count(*) FILTER (NOT late AND outcome = 'urgent') AS urgent_count,
           count(*) FILTER (NOT late AND outcome = 'normal') AS normal_count,
           count(*) FILTER (NOT late AND outcome = 'no_evidence') AS no_evidence_count,
           count(*) FILTER (late) AS late_count
    FROM (SELECT *, received_at > changed_at + INTERVAL 168 HOURS AS late FROM {_SCORED})
    WHERE changed_at IS NOT NULL GROUP BY ALL"""

STREAM_ESCALATIONS = f"""
    SELECT update_id, student_id, changed_at,
           coalesce(lag(u.outcome) OVER (PARTITION BY student_id ORDER BY changed_at, update_id),
                    a.outcome) AS previous_outcome,
           u.urgent_cv
    FROM {_SCORED} u LEFT JOIN {ADVICE_SUBQUERY} a USING (student_id)
    WHERE changed_at IS NOT NULL
    QUALIFY u.outcome = 'urgent' AND previous_outcome IS DISTINCT FROM 'urgent'"""

STREAM_ANSWER_REQUESTS = f"""
    SELECT DISTINCT request_id, requested_at, student_id, decision, maximum_method, fired_rules
    FROM advice_requests JOIN {ADVICE_SUBQUERY} USING (student_id)
    JOIN (SELECT student_id,
                 coalesce(string_agg(rule_id, ',' ORDER BY step) FILTER (cv > 0), '') AS fired_rules
          FROM {RULE_VALUES} GROUP BY student_id) USING (student_id)"""

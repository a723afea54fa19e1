"""DuckDB SQL for the change feed jobs."""

from cohortwise.plans.advice_sql import ADVICE_SUBQUERY, advice_subquery, statistics

_NUMERIC_COLUMNS = ("studytime", "absences", "g1", "g2", "g3")


def number(text_expr: str) -> str:
    """Build an expression that parses text as a finite double, or returns null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text_expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


UPDATES = f"""(
    SELECT DISTINCT update_id, student_id, changed_at, received_at, school,
           coalesce(u.withdrawn, false) AS withdrawn,
           {", ".join(f"{number('u.' + name)} AS {name}" for name in _NUMERIC_COLUMNS)},
           {" + ".join(f"(u.{name} IS NOT NULL)::INT" for name in _NUMERIC_COLUMNS)} AS typed
    FROM student_updates u)"""

LATEST_UPDATES = f"""(
    FROM {UPDATES} WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

NUMERIC_COERCE = f"""
    SELECT update_id, {", ".join(_NUMERIC_COLUMNS)},
           typed - {" - ".join(f"({name} IS NOT NULL)::INT" for name in _NUMERIC_COLUMNS)} AS rejected
    FROM {UPDATES}"""

STUDENTS_UPSERT = f"""
    SELECT student_id,
           {", ".join(f"if(update_id IS NULL, s.{n}, u.{n}) AS {n}" for n in ("school", *_NUMERIC_COLUMNS))},
           age, update_id AS last_update_id
    FROM students s FULL JOIN {LATEST_UPDATES} u USING (student_id) WHERE withdrawn IS NOT true"""

ADVICE_REFRESH = f"""
    WITH merged AS ({STUDENTS_UPSERT})
    SELECT student_id,
           CASE WHEN o.outcome IS NULL THEN 'added' WHEN n.outcome IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           o.outcome AS old_outcome, n.outcome AS new_outcome, o.urgent_cv AS old_urgent_cv,
           n.urgent_cv AS new_urgent_cv,
           student_id IN (SELECT student_id FROM {LATEST_UPDATES}) AS had_update
    FROM {ADVICE_SUBQUERY} o FULL JOIN {advice_subquery("merged", f", {statistics('merged')}")} n USING (student_id)
    WHERE o.outcome IS DISTINCT FROM n.outcome"""

DECISION_HISTORY = f"""
    WITH moments AS (
        SELECT student_id, changed_at, arg_max(if(withdrawn, 'withdrawn', outcome), update_id) AS outcome
        FROM {advice_subquery(UPDATES)} WHERE student_id IS NOT NULL AND changed_at IS NOT NULL GROUP BY ALL
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY changed_at)
                - row_number() OVER (PARTITION BY student_id, outcome ORDER BY changed_at) AS run
        FROM moments)
    SELECT student_id, min(changed_at) AS valid_from,
           lead(min(changed_at)) OVER (PARTITION BY student_id ORDER BY min(changed_at)) AS valid_to,
           outcome, count(*) AS update_count
    FROM runs GROUP BY student_id, outcome, run"""

ADVISE_REQUESTS_AS_OF = f"""
    WITH in_force AS (
        SELECT request_id, r.student_id, update_id, withdrawn, urgent_cv, normal_cv, decision
        FROM advice_requests r
        LEFT JOIN {advice_subquery(UPDATES)} u ON u.student_id = r.student_id AND changed_at <= requested_at
        QUALIFY row_number() OVER (
            PARTITION BY request_id ORDER BY changed_at DESC, update_id DESC) = 1)
    SELECT request_id, student_id, update_id,
           CASE WHEN withdrawn THEN 'withdrawn' WHEN update_id IS NOT NULL THEN 'update'
                WHEN a.decision IS NOT NULL THEN 'cohort' ELSE 'unknown' END AS basis,
           CASE basis WHEN 'update' THEN u.urgent_cv WHEN 'cohort' THEN a.urgent_cv END AS urgent_cv,
           CASE basis WHEN 'update' THEN u.normal_cv WHEN 'cohort' THEN a.normal_cv END AS normal_cv,
           CASE basis WHEN 'update' THEN u.decision WHEN 'cohort' THEN a.decision END AS decision
    FROM in_force u LEFT JOIN {ADVICE_SUBQUERY} a USING (student_id)"""

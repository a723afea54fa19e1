"""DuckDB SQL for staff-recorded facts and the concept hierarchy."""

from cohortwise.plans.advice_sql import ADVICE_SUBQUERY

VALID_FACTS = """(
    SELECT DISTINCT * FROM student_facts
    WHERE student_id IS NOT NULL AND concept IS NOT NULL AND isfinite(degree)
      AND degree BETWEEN 0 AND 1)"""
PROBABILISTIC_UNION = "list_reduce(list(degree), lambda r, v: r + v - r * v)"

FUZZY_CONNECTIVES = f"""
    SELECT student_id, concept, count(*) AS fact_count, min(degree) AS and_degree,
           max(degree) AS or_degree, 1 - max(degree) AS not_degree
    FROM {VALID_FACTS} GROUP BY ALL"""

EVIDENCE_UNION = f"""
    SELECT student_id, count(*) AS concept_count, max(degree) AS maximum_method,
           first(concept ORDER BY degree DESC, concept) AS top_concept,
           {PROBABILISTIC_UNION} AS union_method
    FROM (SELECT student_id, concept, max(degree) AS degree FROM {VALID_FACTS} GROUP BY ALL)
    GROUP BY student_id"""

FACT_CONCEPT_LOOKUP = """
    SELECT DISTINCT fact_id, student_id, f.concept, c.concept IS NOT NULL AS listed, parent, relation
    FROM student_facts f LEFT JOIN concepts c ON c.concept = f.concept"""

_WITH_ANCESTOR_FACTS = f"""
    WITH RECURSIVE walks(start, name, met) AS (
        SELECT DISTINCT concept, concept, [concept] FROM {VALID_FACTS}
        UNION ALL
        SELECT start, parent, list_append(met, parent) FROM walks JOIN concepts ON concept = name
        WHERE NOT list_contains(met, parent)
    ), reached AS (
        SELECT student_id, name AS concept, degree, len(met) - 1 AS distance
        FROM {VALID_FACTS} f JOIN walks ON start = f.concept)"""

FACT_INHERITANCE = f"""{_WITH_ANCESTOR_FACTS}
    SELECT student_id, concept, max(degree) AS degree, count(*) AS fact_count,
           min(distance)::INT AS distance
    FROM reached GROUP BY ALL"""

CONCEPT_ROLLUP = f"""{_WITH_ANCESTOR_FACTS}
    SELECT concept, count(*) FILTER (distance = 0) AS direct_facts, count(degree) AS total_facts,
           avg(degree) AS mean_degree, count(DISTINCT student_id) AS student_count,
           count(DISTINCT student_id) FILTER (outcome = 'urgent') AS urgent_students
    FROM concepts LEFT JOIN reached USING (concept) LEFT JOIN {ADVICE_SUBQUERY} USING (student_id)
    GROUP BY concept"""

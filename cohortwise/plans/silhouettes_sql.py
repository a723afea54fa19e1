"""DuckDB SQL queries for exact silhouette scores, using brute-force pairwise distances; for small tables only."""

from cohortwise.plans.prototypes_sql import ASSIGNED_ADVICE, assignment_ctes

_SCORES = """
    spots AS (SELECT label, point, count(*) AS weight FROM points GROUP BY ALL),
    means AS (
        SELECT p.label, p.point, p.label = q.label AS is_own,
               sum(q.weight * list_distance(p.point, q.point))
                   / nullif(sum(q.weight) - (p.label = q.label)::INT, 0) AS distance
        FROM spots p, spots q GROUP BY p.label, p.point, q.label
    ), scores AS (
        SELECT label, point, max(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b,
               CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                    ELSE (b - a) / greatest(a, b) END AS silhouette
        FROM means GROUP BY label, point)"""

SILHOUETTE_PER_STUDENT = f"""{assignment_ctes()},
    points AS MATERIALIZED (
        SELECT student_id, cluster AS label, [gpa_norm, attendance_norm, workload_norm] AS point
        FROM {ASSIGNED_ADVICE}), {_SCORES}
    SELECT student_id, label AS cluster, a AS own_distance, b AS other_distance, silhouette
    FROM points JOIN scores USING (label, point)"""

SILHOUETTE_EXACT = f"""
    WITH sound AS (
        SELECT label, embedding::DOUBLE[] AS point FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) > 0
          AND len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
    ), points AS (
        FROM sound WHERE len(point) = (
            SELECT len(point) FROM sound GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    ), {_SCORES}, labels AS (
        SELECT label, count(*) AS point_count, sum(silhouette) AS score,
               count(*) OVER () BETWEEN 2 AND sum(count(*)) OVER () - 1 AS is_defined
        FROM points JOIN scores USING (label, point) GROUP BY label)
    SELECT label, point_count, if(is_defined, score / point_count, NULL) AS label_silhouette,
           if(is_defined, sum(score) OVER () / sum(point_count) OVER (), NULL) AS overall_silhouette
    FROM labels"""

"""DuckDB SQL queries for prototype-based segmentation, using dense one-hot vectors."""

from cohortwise.plans.advice_sql import ADVICE_SUBQUERY
from cohortwise.plans.preparation_sql import WITH_MODEL, encoded_subquery
from cohortwise.plans.reports_sql import interpretation_subquery


def _dense_vectors_subquery(source: str, key_column: str) -> str:
    return f"""(
        SELECT {key_column}, list(coalesce(feature_value, 0) ORDER BY feature_no) AS vector
        FROM (SELECT {key_column}, feature_no FROM {source}, model)
        LEFT JOIN {encoded_subquery(source, key_column)} USING ({key_column}, feature_no)
        GROUP BY {key_column})"""


def assignment_ctes(source: str = "students") -> str:
    """Build CTEs for all student-to-prototype ``distances`` and each student's nearest prototype (``assigned``)."""
    return f"""{WITH_MODEL},
        vectors AS MATERIALIZED {_dense_vectors_subquery(source, "student_id")},
        distances AS MATERIALIZED (
            SELECT student_id, prototype_id AS cluster,
                   list_distance(s.vector, p.vector) ** 2 AS squared_distance
            FROM vectors s, {_dense_vectors_subquery("prototypes", "prototype_id")} p
        ), assigned AS (
            FROM distances QUALIFY row_number() OVER (
                PARTITION BY student_id ORDER BY round(squared_distance, 9), cluster) = 1)"""


ASSIGNED_ADVICE = f"(FROM assigned JOIN {ADVICE_SUBQUERY} USING (student_id))"

CLUSTER_ASSIGN = f"{assignment_ctes()} SELECT * FROM assigned"

CLUSTER_INERTIA = f"""{assignment_ctes()},
    candidates AS (
        SELECT row_number() OVER (ORDER BY prototype_id)::INT AS k, prototype_id FROM prototypes
    ), nearest AS (
        SELECT k, cluster, squared_distance
        FROM distances JOIN candidates ON cluster <= prototype_id AND k BETWEEN 2 AND 8
        QUALIFY row_number() OVER (
            PARTITION BY k, student_id ORDER BY round(squared_distance, 9), cluster) = 1)
    SELECT k, sum(cost) AS inertia, count(*)::INT AS occupied, max(members) AS largest_cluster
    FROM (SELECT k, count(*) AS members, sum(squared_distance) AS cost
          FROM nearest GROUP BY k, cluster)
    GROUP BY k"""

CLUSTER_SUMMARY = f"""{assignment_ctes()}
    SELECT cluster, student_count, round_even(gpa * 100, 0) / 100 AS gpa,
           round_even(attendance * 100, 0) / 100 AS attendance,
           round_even(workload * 100, 0) / 100 AS workload, interpretation
    FROM {interpretation_subquery(ASSIGNED_ADVICE, "cluster")}"""

CLUSTER_PROJECTION = f"""{assignment_ctes()}
    SELECT student_id, vector[1] AS x, coalesce(vector[2], 0) AS y, cluster
    FROM assigned JOIN vectors USING (student_id)"""

CLUSTER_SCATTER_GRID = f"""
    SELECT floor(p.x * 4) / 4 AS x, floor(p.y * 4) / 4 AS y, cluster, count(*) AS student_count
    FROM ({CLUSTER_PROJECTION}) p GROUP BY ALL"""

CLUSTER_TRAITS = f"""{assignment_ctes()},
    means AS (
        SELECT cluster, feature_no, column_name, category, avg(vector[feature_no + 1]) AS cluster_mean,
               count(*) AS members
        FROM assigned JOIN vectors USING (student_id), model GROUP BY ALL
    ), compared AS (
        SELECT *, if(category IS NULL, 0,
                     sum(cluster_mean * members) OVER position / sum(members) OVER position
                  ) AS cohort_mean
        FROM means WINDOW position AS (PARTITION BY feature_no))
    SELECT cluster,
           row_number() OVER (PARTITION BY cluster
               ORDER BY round(abs(cluster_mean - cohort_mean), 9) DESC, feature_no)::INT AS trait_rank,
           feature_no, column_name, category, cluster_mean, cohort_mean
    FROM compared QUALIFY trait_rank <= 10"""

CLUSTER_OUTLIERS = f"""{assignment_ctes()}
    SELECT student_id, cluster,
           row_number() OVER (PARTITION BY cluster
               ORDER BY round(squared_distance, 6) DESC, student_id) AS outlier_rank,
           squared_distance,
           squared_distance / nullif(avg(squared_distance) OVER members, 0) AS distance_ratio
    FROM assigned WINDOW members AS (PARTITION BY cluster)
    QUALIFY outlier_rank <= ceil(count(*) OVER members / 100)"""

SEGMENT_DECISION_CROSSTAB = f"""{assignment_ctes()}
    SELECT cluster, outcome, interpretation, count(*) AS student_count,
           count(*) / max(names.student_count) AS cluster_share, avg(urgent_cv) AS mean_urgent_cv
    FROM {ASSIGNED_ADVICE} JOIN {interpretation_subquery(ASSIGNED_ADVICE, "cluster")} names USING (cluster)
    GROUP BY cluster, outcome, interpretation"""

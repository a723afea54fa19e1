"""DuckDB SQL queries for exact column profiles."""

from cohortwise.sources.tables import STUDENT_RECORD

_COLUMN_TYPES = dict(column.split() for column in STUDENT_RECORD.split(","))
NUMERIC_COLUMNS = [name for name, dtype in _COLUMN_TYPES.items() if dtype != "string"]
TEXT_COLUMNS = [name for name, dtype in _COLUMN_TYPES.items() if dtype == "string"]
ALL_COLUMNS = f"""(
    SELECT column_name, list_contains({TEXT_COLUMNS}, column_name) AS is_text
    FROM unnest({list(_COLUMN_TYPES)}) AS names(column_name))"""


def cells(source: str, key_column: str = "student_id") -> str:
    """Build a subquery that unpivots to one row per record and column, with the value in ``number`` or ``word``."""
    numeric_values = ", ".join(
        name if name in NUMERIC_COLUMNS else "NULL" for name in _COLUMN_TYPES
    )
    text_values = ", ".join(
        name if name in TEXT_COLUMNS else "NULL" for name in _COLUMN_TYPES
    )
    return f"""(
        SELECT {key_column}, unnest({list(_COLUMN_TYPES)}) AS column_name,
               unnest(range(1, {len(_COLUMN_TYPES) + 1}))::INT AS column_no,
               unnest({[name in TEXT_COLUMNS for name in _COLUMN_TYPES]}) AS is_text,
               unnest([{numeric_values}])::DOUBLE AS number, unnest([{text_values}]) AS word
        FROM {source})"""


def profile_subquery(source: str, group_keys: str) -> str:
    """Build a subquery that computes summary statistics for unpivoted rows, grouped by ``group_keys``."""
    return f"""(
        SELECT {group_keys}, count(*) - count(number) - count(word) AS null_count,
               count(number) + count(word) AS non_null,
               CASE WHEN bool_or(is_text) THEN count(DISTINCT word) END AS distinct_values,
               first(word ORDER BY uses DESC, word) AS top, nullif(max(uses), 0) AS freq,
               avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min_value,
               quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
               quantile_cont(number, 0.75) AS p75, max(number) AS max_value
        FROM (SELECT *, count(word) OVER (PARTITION BY {group_keys}, word) AS uses FROM {source})
        GROUP BY {group_keys})"""


DESCRIBE_DATASET = f"""
    SELECT * EXCLUDE (null_count) FROM {profile_subquery(cells("students"), "column_name, column_no")}"""

DESCRIBE_BY_SCHOOL = f"""
    SELECT * FROM {profile_subquery(cells("students", "school"), "school, column_name")}
    WHERE column_name != 'school'"""

DATASET_SHAPE = f"""
    SELECT count(*) AS row_count, {len(_COLUMN_TYPES)} AS column_count,
           {len(NUMERIC_COLUMNS)} AS numeric_columns, {len(TEXT_COLUMNS)} AS text_columns,
           (SELECT count(*) FROM students WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
           (SELECT count(DISTINCT (column_name, word)) FROM {cells("students")}
            WHERE column_name != 'g3' AND (number IS NOT NULL OR word IS NOT NULL)
           ) AS matrix_columns
    FROM students"""

INTAKE_PROFILE_SHIFT = f"""
    WITH cohort AS {cells("students")}, intake AS {cells("new_students")},
    before AS (
        SELECT column_name, avg((number IS NULL AND word IS NULL)::INT) AS cohort_null_share,
               avg(number) AS mean, stddev_pop(number) AS deviation, min(number) AS low,
               max(number) AS high, list(DISTINCT word) AS words
        FROM cohort GROUP BY column_name
    ), shares AS (
        SELECT column_name, word,
               side * count(*) / sum(count(*)) OVER (PARTITION BY column_name, side) AS share
        FROM (SELECT *, -1 AS side FROM cohort UNION ALL SELECT *, 1 FROM intake)
        WHERE word IS NOT NULL GROUP BY column_name, word, side
    ), variation AS (
        SELECT column_name, sum(gap) / 2 AS distance
        FROM (SELECT column_name, abs(sum(share)) AS gap FROM shares GROUP BY column_name, word)
        GROUP BY column_name)
    SELECT column_name, cohort_null_share,
           avg((number IS NULL AND word IS NULL)::INT) FILTER (student_id IS NOT NULL) AS intake_null_share,
           CASE WHEN cohort_null_share < 1 AND intake_null_share < 1 THEN coalesce(
               distance, (avg(number) - mean) / if(deviation = 0, 1, deviation)) END AS shift,
           CASE WHEN cohort_null_share < 1 THEN avg(if(is_text,
               NOT list_contains(words, word), number NOT BETWEEN low AND high)::INT)
           END AS unseen_share
    FROM before LEFT JOIN intake USING (column_name) LEFT JOIN variation USING (column_name)
    GROUP BY column_name, cohort_null_share, mean, deviation, distance"""

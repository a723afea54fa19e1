"""DuckDB SQL queries for feature preprocessing."""

from cohortwise.plans.profiles_sql import NUMERIC_COLUMNS, TEXT_COLUMNS, cells

_FEATURES = [name for name in NUMERIC_COLUMNS if name != "g3"]

WITH_MODEL = f"""
    WITH raw AS (SELECT * FROM {cells("students")} WHERE column_name != 'g3'),
    scales AS (
        SELECT column_name, column_no, is_text, fill_number,
               avg(coalesce(number, fill_number)) AS mean,
               stddev_pop(coalesce(number, fill_number)) AS deviation
        FROM raw JOIN (SELECT column_name, median(number) AS fill_number FROM raw GROUP BY ALL)
        USING (column_name)
        WHERE fill_number IS NOT NULL GROUP BY ALL
    ), categories AS (
        SELECT column_name, column_no, is_text, word AS category,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word) = 1 AS is_fill,
               count(*) AS category_count
        FROM raw WHERE word IS NOT NULL GROUP BY column_name, column_no, is_text, word
    ), model AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY is_text, column_no, category) - 1)::INT AS feature_no,
               * EXCLUDE (column_no, is_text)
        FROM (FROM scales UNION ALL BY NAME FROM categories))"""


def encoded_subquery(source: str, key_column: str = "student_id") -> str:
    """Build a subquery over ``WITH_MODEL`` with one encoded row per record and feature column."""
    return f"""(
        SELECT {key_column}, c.column_name, if(is_text, own.feature_no, fill.feature_no) AS feature_no,
               CASE WHEN is_text THEN (own.feature_no IS NOT NULL)::DOUBLE
                    ELSE (coalesce(number, fill.fill_number) - fill.mean)
                         / if(fill.deviation = 0, 1, fill.deviation) END AS feature_value
        FROM {cells(source, key_column)} c
        JOIN (FROM model WHERE is_fill IS NOT false) fill ON fill.column_name = c.column_name
        LEFT JOIN model own
            ON own.column_name = c.column_name AND own.category = coalesce(word, fill.category))"""


def _build_impute_query(columns: list[str], fill_column: str) -> str:
    fill_exprs = {
        name: f"(SELECT {fill_column} FROM model WHERE column_name = '{name}' AND is_fill IS NOT false)"
        for name in columns
    }
    select_list = ", ".join(
        f"coalesce(s.{name}, {expr}) AS {name}" for name, expr in fill_exprs.items()
    )
    count_expr = " + ".join(
        f"(s.{name} IS NULL AND {expr} IS NOT NULL)::INT"
        for name, expr in fill_exprs.items()
    )
    return f"{WITH_MODEL} SELECT student_id, {select_list}, {count_expr} AS filled_count FROM students s"


IMPUTE_MEDIAN = _build_impute_query(_FEATURES, "fill_number")
IMPUTE_MODE = _build_impute_query(TEXT_COLUMNS, "category")

STANDARD_SCALE = f"""{WITH_MODEL}
    SELECT student_id,
           {", ".join(f"max(feature_value) FILTER (column_name = '{name}') AS {name}" for name in _FEATURES)}
    FROM {encoded_subquery("students")} GROUP BY student_id"""

FEATURE_MATRIX = f"{WITH_MODEL} SELECT * FROM {encoded_subquery('students')}"
PREPROCESSOR_FIT = f"{WITH_MODEL} SELECT * FROM model"
PREPROCESSOR_APPLY = f"{WITH_MODEL} SELECT * FROM {encoded_subquery('new_students')}"

"""DuckDB SQL queries for the roster jobs."""

from cohortwise.plans.advice_sql import ADVICE_COLUMNS, advice_subquery, statistics
from cohortwise.plans.changes_sql import number
from cohortwise.plans.profiles_sql import profile_subquery
from cohortwise.plans.rosters import SCHOOL_NULL_MARKERS

_FIELD_PATTERN = '("([^"]|"")*"|[^";]*)'
_REQUIRED_HEADERS = ["studytime", "absences", "G1", "G2", "G3"]


def _field_by_header(header: str) -> str:
    return f"cells[list_position(names, '{header}')]"


WITH_FILES = f"""
    WITH stripped AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS line_no,
               regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''), chr(13) || '$', '') AS line
        FROM roster_lines
    ), split AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) = 1 AS is_header,
               CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(;{_FIELD_PATTERN})*') THEN list_transform(
                   regexp_extract_all(line || ';', '{_FIELD_PATTERN};', 1),
                   lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
        FROM stripped WHERE NOT regexp_full_match(line, ' *')
    ), headers AS (
        SELECT file_id, fields AS names,
               list_filter({_REQUIRED_HEADERS}, lambda name: NOT list_contains(fields, name)) AS lacking
        FROM split WHERE is_header
    ), data_lines AS MATERIALIZED (
        SELECT *, CASE WHEN names IS NULL OR len(lacking) > 0 THEN 'rejected_file'
                       WHEN fields IS NULL THEN 'bad_quoting'
                       WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
               list_transform(fields,
                   lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f)) AS cells
        FROM split JOIN headers USING (file_id) WHERE NOT is_header
    ), loaded AS MATERIALIZED (
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS student_number,
               byte_offset, {_field_by_header("school")} AS school,
               {", ".join(f"{number(_field_by_header(name))} AS {name.lower()}" for name in _REQUIRED_HEADERS)}
        FROM data_lines WHERE reason IS NULL
    ), checked AS (
        SELECT file_id, coalesce(line_count, 0) AS data_lines, len(names)::INT AS column_count,
               CASE WHEN line_count IS NULL THEN 'empty' WHEN names IS NULL THEN 'bad_header'
                    WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
               if(status = 'missing_columns', array_to_string(lacking, ','), NULL) AS missing_columns
        FROM (SELECT DISTINCT file_id FROM roster_lines) LEFT JOIN headers USING (file_id)
        LEFT JOIN (SELECT file_id, count(*) AS line_count FROM data_lines GROUP BY ALL) USING (file_id))"""

FILE_ADVICE = f"""(
    FROM {advice_subquery("loaded", f"JOIN {statistics('loaded', 'file_id')} ON cohort = file_id")}
    WHERE median_gpa + median_attendance + median_workload IS NOT NULL)"""

WITH_TYPES = f"""{WITH_FILES},
    entries AS MATERIALIZED (
        SELECT file_id, byte_offset, names[place] AS column_name, place::INT AS column_no,
               cells[place] AS entry, {number("cells[place]")} AS parsed
        FROM (SELECT *, generate_subscripts(names, 1) AS place FROM data_lines WHERE reason IS NULL)
        WHERE list_position(names, names[place]) = place
    ), types AS (
        SELECT file_id, column_name, column_no, count(*) - count(entry) AS null_count,
               CASE WHEN count(entry) = 0 THEN 'empty' WHEN count(parsed) < count(entry) THEN 'string'
                    WHEN bool_and(regexp_full_match(entry, '[-+ 0-9]*')) THEN 'integer'
                    ELSE 'double' END AS data_type
        FROM entries GROUP BY file_id, column_name, column_no)"""

ROSTER_VALIDATE = f"""{WITH_FILES}
    SELECT file_id, coalesce(status, 'not_found') AS status, missing_columns,
           coalesce(data_lines, 0) AS data_lines, column_count, file_name IS NOT NULL AS logged
    FROM checked FULL JOIN roster_files USING (file_id)"""

ROSTER_LOAD = f"{WITH_FILES} SELECT * FROM loaded"

ROSTER_QUARANTINE = f"""{WITH_FILES}
    SELECT file_id, byte_offset, line_no, reason, line_text FROM data_lines WHERE reason IS NOT NULL"""

ROSTER_ROW_NUMBERS = f"""{WITH_FILES}
    SELECT file_id, byte_offset,
           row_number() OVER (ORDER BY received_at NULLS LAST, file_id, byte_offset) AS cohort_number
    FROM loaded LEFT JOIN roster_files USING (file_id)"""

ROSTER_INFER_TYPES = f"""{WITH_TYPES}
    SELECT *, CASE WHEN column_name = 'G3' OR data_type = 'empty' THEN 'dropped'
                   WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS feature_role
    FROM types"""

ROSTER_TYPED_FIELDS = f"""{WITH_FILES},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS student_number
        FROM data_lines WHERE reason IS NULL
    ), entries AS MATERIALIZED (
        SELECT file_id, student_number, names[place] AS column_name,
               if(fields[place] IN {("", *SCHOOL_NULL_MARKERS)}, NULL, fields[place]) AS entry
        FROM (SELECT *, generate_subscripts(names, 1) AS place FROM numbered)
        WHERE list_position(names, names[place]) = place
    ), types AS (
        SELECT file_id, column_name,
               CASE WHEN count(entry) = 0 THEN 'empty' WHEN count({number("entry")}) < count(entry) THEN 'string'
                    WHEN bool_and(regexp_full_match(entry, '[-+ 0-9]*'))
                         AND count(try_cast(entry AS BIGINT)) = count(entry) THEN 'integer'
                    ELSE 'double' END AS data_type
        FROM entries GROUP BY file_id, column_name)
    SELECT file_id, student_number, column_name, data_type,
           if(data_type = 'integer', try_cast(entry AS BIGINT), NULL) AS integer_value,
           if(data_type = 'double', {number("entry")}, NULL) AS double_value,
           if(data_type = 'string', entry, NULL) AS text_value
    FROM entries JOIN types USING (file_id, column_name)"""

ROSTER_DESCRIBE = f"""{WITH_TYPES},
    typed AS (
        SELECT file_id, column_name, data_type = 'string' AS is_text,
               if(is_text, NULL, parsed) AS number, if(is_text, entry, NULL) AS word
        FROM entries JOIN types USING (file_id, column_name))
    SELECT * EXCLUDE (null_count) FROM {profile_subquery("typed", "file_id, column_name")}"""

ROSTER_ADVISE = (
    f"{WITH_FILES} SELECT file_id, student_number, {ADVICE_COLUMNS} FROM {FILE_ADVICE}"
)

ROSTER_INCREMENTAL_LOAD = f"""{WITH_FILES}
    SELECT file_name, student_number, file_id, school, studytime, absences, g1, g2, g3
    FROM loaded JOIN roster_files USING (file_id)
    QUALIFY rank() OVER (
        PARTITION BY file_name ORDER BY received_at DESC NULLS LAST, file_id DESC) = 1"""

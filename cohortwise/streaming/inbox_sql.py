"""DuckDB reference query for the roster inbox report after all lines are processed."""

from cohortwise.plans.rosters_sql import FILE_ADVICE, WITH_FILES

STREAM_ROSTER_INBOX = f"""{WITH_FILES}
    SELECT file_id, status, count(*) FILTER (kind = 'loaded') AS loaded_count,
           count(*) FILTER (kind = 'rejected') AS rejected_count,
           count(*) FILTER (kind = 'urgent') AS urgent_count,
           count(*) FILTER (kind = 'normal') AS normal_count,
           count(*) FILTER (kind = 'no_evidence') AS no_evidence_count
    FROM checked
    LEFT JOIN (SELECT file_id, if(reason IS NULL, 'loaded', 'rejected') AS kind FROM data_lines
               UNION ALL SELECT file_id, outcome FROM {FILE_ADVICE}) USING (file_id)
    GROUP BY file_id, status"""

-- with: missing_markers
WITH cells AS (
    SELECT file_name, column_name,
           if(list_contains((FROM missing_markers), cell), NULL, cell) AS text,
           CASE WHEN column_name = 'summary' THEN 500
                WHEN column_name = 'project' THEN 255
                WHEN column_name IN ('priority', 'severity', 'view_status', 'status', 'resolution')
                    THEN 50
                WHEN column_name NOT IN ('bug_id', 'date_submitted', 'updated') THEN 100 END AS most
    FROM (SELECT * EXCLUDE (fetched_at) REPLACE (bug_id::VARCHAR AS bug_id) FROM dump_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
)
SELECT file_name, column_name, count(*) AS row_count, count(*) - count(text) AS missing_values,
       count(*) FILTER (length(text) > most) AS too_long,
       count(text) FILTER (
           column_name IN ('date_submitted', 'updated')
           AND NOT (regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){1,2})?')
                    AND try_cast(split_part(text, ' ', 1) AS DATE) IS NOT NULL)) AS unreadable,
       (max(length(text)) FILTER (column_name <> 'bug_id'))::INTEGER AS max_length
FROM cells
GROUP BY file_name, column_name

-- with: members
SELECT table_name, count(id) AS row_count, min(id) AS min_key, max(id) AS max_key
FROM (
    SELECT 'dim_' || dimension AS table_name, id FROM members
    UNION SELECT 'dim_os', os_id FROM dim_os
    UNION SELECT 'dim_calendar', date_id FROM dim_calendar
    UNION SELECT 'dim_' || unnest(['calendar', 'project', 'user', 'version', 'category', 'os',
        'status',
                                   'priority', 'severity', 'reproducibility']), 0
    UNION SELECT 'fact_bug', bug_fact_key FROM fact_bug
    UNION SELECT 'fact_bug', NULL
)
GROUP BY table_name

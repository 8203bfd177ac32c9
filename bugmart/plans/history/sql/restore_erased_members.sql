-- with: members
WITH held AS (
    SELECT unnest(['calendar', 'calendar', 'calendar', 'calendar', 'project', 'user', 'user',
                   'priority', 'severity', 'reproducibility', 'version', 'version', 'category',
                   'os', 'status', 'status', 'status']) AS dimension,
           unnest([start_date_id, end_date_id, date_submitted_id, date_updated_id, project_id,
                   reporter_id, assignee_id, priority_id, severity_id, reproducibility_id,
                   product_version_id, version_fixed_id, category_id, os_id, view_status_id,
                   status_id, resolution_id]) AS id
    FROM fact_bug
),
known AS (
    SELECT dimension, id FROM members
    UNION ALL SELECT 'os', os_id FROM dim_os
    UNION ALL SELECT 'calendar', date_id FROM dim_calendar
)
SELECT dimension, id AS member_id,
       CASE WHEN dimension = 'calendar'
            THEN coalesce(try(make_date(id // 10000, id // 100 % 100, id % 100))::VARCHAR,
                          '1900-01-01')
            WHEN id = 0 THEN 'Unknown'
            ELSE 'Erased ' || id END AS member_name,
       count(*) AS uses
FROM held ANTI JOIN known USING (dimension, id)
WHERE id IS NOT NULL
GROUP BY dimension, id

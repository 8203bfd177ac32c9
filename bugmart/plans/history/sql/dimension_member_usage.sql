-- with: members
WITH uses AS (
    SELECT DISTINCT bug_fact_key, bug_id, is_current, start_date_id,
           unnest(['project', 'user', 'user', 'priority', 'severity', 'reproducibility', 'version',
                   'version', 'category', 'os', 'status', 'status', 'status']) AS dimension,
           unnest([project_id, reporter_id, assignee_id, priority_id, severity_id,
               reproducibility_id,
                   product_version_id, version_fixed_id, category_id, os_id, view_status_id,
                   status_id,
                   resolution_id]) AS id
    FROM fact_bug
)
SELECT dimension, id AS member_id, count(bug_id) AS history_rows,
       count(DISTINCT bug_id) FILTER (is_current) AS current_bugs,
       max(start_date_id) AS last_start_date_id
FROM (SELECT dimension, id FROM members UNION ALL SELECT 'os', os_id FROM dim_os)
LEFT JOIN uses USING (dimension, id)
GROUP BY dimension, id

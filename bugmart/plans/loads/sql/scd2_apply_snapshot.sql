-- with: staged_versions, facts
WITH next_snapshot AS (
    SELECT * FROM staged_versions
    WHERE start_date_id > (SELECT coalesce(max(start_date_id), 0) FROM fact_bug)
    QUALIFY snapshot_date = min(snapshot_date) OVER ()
),
merged AS (
    SELECT f.*, snapshot_date AS cut, if(cut IS NULL, 'kept', 'closed') AS action
    FROM facts f LEFT JOIN next_snapshot s ON s.bug_id = if(f.is_current, f.bug_id, NULL)
    UNION ALL BY NAME
    SELECT *, true AS is_current, 'inserted' AS action FROM next_snapshot
)
SELECT bug_id, bug_fact_key AS stored_key, action, start_date_id,
       coalesce(strftime(cut - 1, '%Y%m%d')::BIGINT, end_date_id) AS end_date_id,
       is_current AND cut IS NULL AS is_current,
       summary, date_submitted_id, date_updated_id, project_name, reporter_name, assignee_name,
       priority_name, severity_name, reproducibility_name, product_version_name,
       version_fixed_name, category_name, os_platform, os_name, os_version, view_status_name,
       status_name, resolution_name
FROM merged

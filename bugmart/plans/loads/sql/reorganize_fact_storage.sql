SELECT request, bug_fact_key, bug_id, start_date_id, end_date_id, is_current, summary,
       date_submitted_id, date_updated_id, project_id, reporter_id, assignee_id, priority_id,
       severity_id, reproducibility_id, product_version_id, version_fixed_id, category_id, os_id,
       view_status_id, status_id, resolution_id
FROM (SELECT *, unnest(['all', 'year', 'bug']) AS request FROM fact_bug)
WHERE CASE request
    WHEN 'year' THEN date_submitted_id BETWEEN 20250101 AND 20251231
    WHEN 'bug' THEN bug_id = (
        SELECT bug_id FROM fact_bug GROUP BY bug_id ORDER BY count(*) DESC, bug_id LIMIT 1)
    ELSE true
END

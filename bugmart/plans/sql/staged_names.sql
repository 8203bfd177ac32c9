-- with: staged_rows
-- Every name that a staged row gives to a one-column dimension.
SELECT *, lower(rtrim(name, ' ')) AS match_name
FROM (
    SELECT snapshot_date,
           unnest(['project', 'user', 'user', 'priority', 'severity', 'reproducibility', 'version',
                   'version', 'category', 'status', 'status', 'status']) AS dimension,
           unnest([project_name, reporter_name, assignee_name, priority_name, severity_name,
                   reproducibility_name, product_version_name, version_fixed_name, category_name,
                   view_status_name, status_name, resolution_name]) AS name
    FROM staged_rows
)

-- with: staged_versions, members
WITH keys AS (SELECT dimension AS d, match_name AS m, min(id) AS id FROM members GROUP BY ALL),
found AS (
    SELECT bug_id, start_date_id, date_submitted_id, date_updated_id,
           (SELECT id FROM keys WHERE d = 'project' AND m = project_name) AS project_id,
           (SELECT id FROM keys WHERE d = 'user' AND m = reporter_name) AS reporter_id,
           (SELECT id FROM keys WHERE d = 'user' AND m = assignee_name) AS assignee_id,
           (SELECT id FROM keys WHERE d = 'priority' AND m = priority_name) AS priority_id,
           (SELECT id FROM keys WHERE d = 'severity' AND m = severity_name) AS severity_id,
           (SELECT id FROM keys WHERE d = 'reproducibility' AND m = reproducibility_name)
               AS reproducibility_id,
           (SELECT id FROM keys WHERE d = 'version' AND m = product_version_name)
                       AS product_version_id,
           (SELECT id FROM keys WHERE d = 'version' AND m = version_fixed_name) AS version_fixed_id,
           (SELECT id FROM keys WHERE d = 'category' AND m = category_name) AS category_id,
           (SELECT min(o.os_id) FROM dim_os o
            WHERE lower(rtrim(o.os_platform, ' ')) = s.os_platform
              AND lower(rtrim(o.os_name, ' ')) = s.os_name
              AND lower(rtrim(o.os_version, ' ')) = s.os_version) AS os_id,
           (SELECT id FROM keys WHERE d = 'status' AND m = view_status_name) AS view_status_id,
           (SELECT id FROM keys WHERE d = 'status' AND m = status_name) AS status_id,
           (SELECT id FROM keys WHERE d = 'status' AND m = resolution_name) AS resolution_id
    FROM staged_versions s
)
SELECT coalesce(COLUMNS(*), 0), (17 - list_count([*COLUMNS(*)]))::INTEGER AS missed_lookups
FROM found

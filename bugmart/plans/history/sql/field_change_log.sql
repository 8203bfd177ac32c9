-- with: versions
WITH cells AS (
    SELECT bug_id, n, started,
           unnest(['status', 'resolution', 'assignee', 'priority', 'severity', 'reproducibility',
                   'category', 'version_fixed']) AS field_name,
           unnest([status_id, resolution_id, assignee_id, priority_id, severity_id,
               reproducibility_id,
                   category_id, version_fixed_id]) AS id,
           unnest([status_name, resolution_name, assignee_name, priority_name, severity_name,
                   reproducibility_name, category_name, version_fixed_name]) AS name
    FROM versions
)
SELECT b.bug_id, b.started AS changed_on, b.field_name, a.name AS old_name, b.name AS new_name
FROM cells a JOIN cells b ON b.bug_id = a.bug_id AND b.field_name = a.field_name AND b.n = a.n + 1
WHERE a.id <> b.id

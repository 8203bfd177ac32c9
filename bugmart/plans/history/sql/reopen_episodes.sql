-- with: versions
SELECT b.bug_id, b.started AS reopened_on, a.resolution_name AS previous_resolution,
       a.assignee_id AS previous_assignee_id,
       (SELECT min(started) FROM versions v WHERE v.bug_id = a.bug_id AND v.n > a.last_open)
                   AS resolved_since,
       (SELECT min(started) FROM versions v WHERE v.bug_id = b.bug_id AND v.n > b.n AND v.resolved)
           AS resolved_again_on
FROM (SELECT *, max(if(resolved, 0, n)) OVER (PARTITION BY bug_id ORDER BY n) AS last_open
                 FROM versions) a
JOIN versions b ON b.bug_id = a.bug_id AND b.n = a.n + 1
WHERE a.resolved AND NOT b.resolved

-- with: versions
SELECT b.started AS load_date, b.project_name, count(*) FILTER (b.n = 1) AS arrived_bugs,
       count(*) FILTER (b.resolved AND a.resolved IS NOT TRUE) AS resolved_bugs,
       count(*) FILTER (a.resolved AND NOT b.resolved) AS reopened_bugs,
       count(*) FILTER (NOT b.resolved) - count(*) FILTER (NOT a.resolved) AS net_change
FROM versions b LEFT JOIN versions a ON a.bug_id = b.bug_id AND a.n = b.n - 1
GROUP BY b.started, b.project_name
HAVING arrived_bugs + resolved_bugs + reopened_bugs > 0

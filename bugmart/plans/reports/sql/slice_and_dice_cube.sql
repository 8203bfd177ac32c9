-- with: facts
SELECT project_name, category_name, severity_name, priority_name,
       count(DISTINCT bug_id) AS current_bugs,
       nullif(count(DISTINCT bug_id) FILTER (NOT resolved), 0) AS open_bugs,
       count(DISTINCT reporter_id) FILTER (reporter_id <> 0) AS reporters,
       avg(fix_days) AS avg_resolution_days
FROM facts
WHERE is_current
GROUP BY CUBE (project_name, category_name, severity_name, priority_name)
HAVING count(*) > 0

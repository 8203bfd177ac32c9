-- with: versions
WITH loads AS (SELECT DISTINCT started AS load_date FROM versions)
SELECT bug_id, started AS last_seen, count(*) AS missed_loads,
       (max(load_date) - started)::INTEGER AS days_unseen, project_name, status_name
FROM versions JOIN loads ON load_date > started
WHERE is_last AND NOT resolved
GROUP BY bug_id, started, project_name, status_name

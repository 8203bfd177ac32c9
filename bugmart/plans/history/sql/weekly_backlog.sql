-- with: versions
WITH mondays AS (
    FROM (SELECT unnest(generate_series(min(started), max(started), INTERVAL 1 DAY))::DATE
                     AS week_start
          FROM versions)
    WHERE isodow(week_start) = 1
)
SELECT week_start, project_name, count(*) AS known_bugs,
       count(*) FILTER (NOT resolved) AS open_bugs,
       count(*) FILTER (NOT resolved AND assignee_id = 0) AS unassigned_open
FROM (FROM mondays JOIN versions ON started <= week_start
      QUALIFY n = max(n) OVER (PARTITION BY week_start, bug_id))
GROUP BY week_start, project_name

-- with: versions
WITH RECURSIVE owned AS (
    SELECT bug_id, n, started, is_last, status_name,
           arg_max(project_id, n) OVER (PARTITION BY bug_id) AS project_id
    FROM versions
),
seen AS (
    SELECT a.project_id, a.status_name, b.status_name AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.project_id, a.status_name) AS chance
    FROM owned a JOIN owned b ON b.bug_id = a.bug_id AND b.n = a.n + 1 AND b.started = a.started + 7
    GROUP BY a.project_id, a.status_name, b.status_name
),
chances AS (
    FROM seen
    UNION ALL
    SELECT project_id, status_name, status_name, if(count(target) = 0, 1, 0)
    FROM owned LEFT JOIN seen USING (project_id, status_name)
    GROUP BY project_id, status_name
),
weeks AS (
    SELECT project_id, 0 AS weeks_ahead, status_name,
           (count(*) FILTER (is_last))::DOUBLE AS expected_bugs
    FROM owned GROUP BY project_id, status_name
    UNION ALL
    SELECT project_id, weeks_ahead + 1, target, sum(expected_bugs * chance)
    FROM weeks JOIN chances USING (project_id, status_name)
    WHERE weeks_ahead < 12
    GROUP BY project_id, weeks_ahead, target
)
SELECT * FROM weeks WHERE weeks_ahead > 0

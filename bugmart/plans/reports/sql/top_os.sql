-- with: facts
WITH best AS (
    SELECT project_name AS scope, os_name, count(*) AS n
    FROM facts WHERE os_name NOT IN ('unknown', '')
    GROUP BY os_name, ROLLUP (project_name)
    QUALIFY n = max(n) OVER (PARTITION BY project_name)
)
SELECT project_name, string_agg(os_name, '' ORDER BY os_name) AS top_os, max(n) AS history_rows,
       count(n)::INTEGER AS tied_names
FROM (SELECT project_name FROM facts UNION SELECT NULL)
LEFT JOIN best ON scope IS NOT DISTINCT FROM project_name
GROUP BY project_name

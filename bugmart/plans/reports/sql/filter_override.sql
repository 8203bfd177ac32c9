-- with: facts
WITH projects AS (
    SELECT project_name,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved), 0) AS resolved_bugs,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND NOT resolved), 0) AS open_bugs
    FROM facts GROUP BY project_name
),
resolutions AS (
    SELECT project_name, resolution_name, resolved,
           nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs
    FROM facts GROUP BY project_name, resolution_name, resolved
)
SELECT project_name, resolution_name, current_bugs, resolved_bugs, open_bugs,
       if(resolved, current_bugs, NULL) AS resolved_here,
       if(current_bugs IS NULL, 0, resolved_bugs / current_bugs) AS correction_rate
FROM resolutions JOIN projects USING (project_name)

-- with: facts
SELECT project_name, category_name,
       nullif(count(DISTINCT bug_id) FILTER (NOT resolved), 0) AS open_bugs,
       nullif(count(DISTINCT bug_id) FILTER (NOT resolved AND severe), 0) AS severe_open,
       nullif(count(DISTINCT bug_id) FILTER (NOT resolved AND severe AND assignee_id = 0), 0)
           AS severe_unassigned,
       if(open_bugs IS NULL, 0, severe_unassigned / open_bugs) AS neglect_ratio
FROM (SELECT *, severity_name IN ('major', 'crash', 'block') AS severe FROM facts WHERE is_current)
GROUP BY project_name, category_name

-- with: facts
SELECT reporter_id, count(DISTINCT bug_id) AS reported_bugs,
       if(count(DISTINCT project_name) = 1, any_value(project_name), NULL) AS only_project,
       string_agg(DISTINCT category_name, '; ' ORDER BY category_name) AS categories,
       max(submitted) AS last_submitted
FROM facts
WHERE is_current AND reporter_id <> 0
GROUP BY reporter_id
HAVING reported_bugs >= 3

-- with: facts
SELECT bug_fact_key, bug_id, started AS started_on, summary, project_name, severity_name,
       assignee_name, resolution_name
FROM facts
WHERE is_current AND NOT resolved

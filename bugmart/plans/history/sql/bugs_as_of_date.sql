-- with: facts
SELECT bug_id, bug_fact_key, start_date_id, summary, assignee_name, priority_name, status_name,
       resolution_name
FROM facts
WHERE 20250518 BETWEEN start_date_id AND coalesce(end_date_id, 20250518)
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY start_date_id DESC, bug_fact_key DESC) = 1

-- with: facts
SELECT bug_fact_key, bug_id, 1 AS issue_count, (status_name IN ('new', 'open'))::INTEGER AS is_open,
       (resolution_name = 'fixed')::INTEGER AS is_fixed, (assignee_id <> 0)::INTEGER AS is_assigned,
       (updated - submitted)::INTEGER AS age_days,
       if(is_fixed = 1, age_days, NULL) AS time_to_resolution_days
FROM facts
WHERE is_current

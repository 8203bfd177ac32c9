-- with: facts
SELECT view_status_name, status_name, resolution_name, count(DISTINCT bug_id) AS current_bugs,
       current_bugs / any_value(status_bugs) AS share_of_status
FROM (SELECT *, count(DISTINCT bug_id) OVER (PARTITION BY view_status_name, status_name)
                 AS status_bugs
      FROM facts WHERE is_current)
GROUP BY view_status_name, status_name, resolution_name

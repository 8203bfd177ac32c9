-- with: versions
WITH assigned AS (
    SELECT bug_id, min(started) AS assigned_on FROM versions WHERE assignee_id <> 0 GROUP BY bug_id
)
SELECT priority_name, count(*) AS bugs, count(wait) AS assigned_bugs, avg(wait) AS avg_wait_days,
       max(wait)::INTEGER AS max_wait_days
FROM (SELECT *, if(assigned_on IS NULL, NULL, greatest(assigned_on - submitted, 0)) AS wait
      FROM versions LEFT JOIN assigned USING (bug_id))
WHERE n = 1 AND submitted >= (SELECT min(started) FROM versions)
GROUP BY priority_name

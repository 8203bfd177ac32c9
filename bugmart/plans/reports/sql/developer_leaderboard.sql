-- with: facts
SELECT category_name, assignee_id, count(DISTINCT bug_id) FILTER (resolved) AS resolved_bugs,
       avg(fix_days) AS avg_resolution_days,
       (rank() OVER (PARTITION BY category_name ORDER BY resolved_bugs DESC,
           avg_resolution_days))::INTEGER
           AS developer_rank
FROM facts
WHERE is_current AND assignee_id <> 0
GROUP BY category_name, assignee_id
HAVING count(fix_days) > 0
QUALIFY developer_rank <= 3

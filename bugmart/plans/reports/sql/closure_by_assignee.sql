-- with: facts
SELECT assignee_id, username, nullif(count(DISTINCT bug_id) FILTER (closed), 0) AS closed_bugs,
       nullif(count(DISTINCT bug_id) FILTER (NOT closed), 0) AS unclosed_bugs,
       if(closed_bugs IS NULL, 0, unclosed_bugs / closed_bugs) AS open_closed_ratio,
       avg(updated - submitted) FILTER (closed) AS avg_closure_days
FROM facts LEFT JOIN dim_user ON user_id = assignee_id
WHERE is_current
GROUP BY assignee_id, username

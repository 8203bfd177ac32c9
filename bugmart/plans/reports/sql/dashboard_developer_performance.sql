-- with: report_year_facts
SELECT assignee_id, username, assigned_bugs, resolved_bugs,
       if(resolved_bugs IS NULL, NULL, rank() OVER (ORDER BY resolved_bugs DESC)) AS resolved_rank,
       avg_resolution_days
FROM (
    SELECT assignee_id, count(DISTINCT bug_id) AS assigned_bugs,
           nullif(count(DISTINCT bug_id) FILTER (resolved), 0) AS resolved_bugs,
           avg(fix_days) AS avg_resolution_days
    FROM report_year_facts
    WHERE is_current AND assignee_id <> 0
    GROUP BY assignee_id
)
LEFT JOIN dim_user ON user_id = assignee_id

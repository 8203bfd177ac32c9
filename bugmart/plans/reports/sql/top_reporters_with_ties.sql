-- with: facts
SELECT project_name, reporter_id, username, count(DISTINCT bug_id) AS reported_bugs,
       (rank() OVER (PARTITION BY project_name ORDER BY reported_bugs DESC))::INTEGER
           AS reporter_rank
FROM facts LEFT JOIN dim_user ON user_id = reporter_id
WHERE is_current AND reporter_id <> 0
GROUP BY project_name, reporter_id, username
QUALIFY reporter_rank <= 5

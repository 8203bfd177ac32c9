-- with: facts
WITH reported AS (
    SELECT reporter_id AS user_id, count(DISTINCT bug_id) AS reported_bugs,
           nullif(count(DISTINCT bug_id) FILTER (fixed), 0) AS reported_fixed
    FROM facts WHERE is_current GROUP BY 1
),
assigned AS (
    SELECT assignee_id AS user_id, count(DISTINCT bug_id) AS assigned_bugs,
           nullif(count(DISTINCT bug_id) FILTER (resolved), 0) AS assigned_resolved,
           nullif(count(DISTINCT bug_id) FILTER (reporter_id = assignee_id), 0) AS self_assigned
    FROM facts WHERE is_current AND assignee_id <> 0 GROUP BY 1
)
SELECT * FROM dim_user LEFT JOIN reported USING (user_id) LEFT JOIN assigned USING (user_id)

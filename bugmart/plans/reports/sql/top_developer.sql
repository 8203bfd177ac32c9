-- with: facts
WITH scoped AS (
    SELECT *, unnest([coalesce(year(submitted), 1900)::INTEGER, NULL]) AS submit_year
    FROM facts WHERE is_current
),
best AS (
    SELECT submit_year AS scope, username, count(DISTINCT bug_id) FILTER (resolved) AS bugs,
           ((20 * sum(fix_days) + count(fix_days)) // (2 * count(fix_days)))::BIGINT AS tenths
    FROM scoped JOIN dim_user ON user_id = assignee_id
    WHERE user_id <> 0
    GROUP BY submit_year, user_id, username
    HAVING count(fix_days) > 0
    QUALIFY row_number() OVER (PARTITION BY submit_year
                               ORDER BY bugs DESC, avg(fix_days), lower(username) DESC,
                               user_id DESC) = 1
)
SELECT submit_year,
       coalesce(printf('%s : %d bugs (%d.%d d/bug)', username, bugs, tenths // 10, tenths % 10),
                'Aucune donnée') AS label
FROM (SELECT submit_year FROM scoped UNION SELECT NULL)
LEFT JOIN best ON scope IS NOT DISTINCT FROM submit_year

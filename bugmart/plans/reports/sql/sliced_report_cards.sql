-- with: facts
WITH scoped AS (
    SELECT *, unnest([severity_name, NULL]) AS scope FROM facts
    WHERE priority_name IN ('normal', 'high', 'urgent')
      AND project_name NOT IN ('quorvane studio', 'véldrune studio', 'veldrune server',
                               ' belmith studio')
    UNION ALL BY NAME SELECT NULL::VARCHAR AS scope
),
developers AS (
    SELECT scope, username, count(DISTINCT bug_id) FILTER (resolved) AS bugs,
           ((20 * sum(fix_days) + count(fix_days)) // (2 * count(fix_days)))::BIGINT AS tenths
    FROM scoped JOIN dim_user ON user_id = assignee_id
    WHERE is_current AND user_id <> 0
    GROUP BY scope, user_id, username
    HAVING count(fix_days) > 0
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY bugs DESC, avg(fix_days),
                               lower(username) DESC, user_id DESC) = 1
),
systems AS (
    SELECT scope, os_name AS name FROM scoped WHERE os_name NOT IN ('unknown', '') GROUP BY 1, 2
    QUALIFY rank() OVER (PARTITION BY scope ORDER BY count(*) DESC) = 1
),
categories AS (
    SELECT scope, category_name AS name FROM scoped WHERE is_current GROUP BY 1, 2
    QUALIFY rank() OVER (PARTITION BY scope ORDER BY count(DISTINCT bug_id) DESC) = 1
)
SELECT scope AS severity_name, count(bug_id) AS history_rows,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved), 0) AS resolved_bugs,
       if(current_bugs IS NULL, 0, resolved_bugs / current_bugs) AS correction_rate,
       avg(fix_days) AS avg_resolution_days,
       coalesce((SELECT printf('%s : %d bugs (%d.%d d/bug)', username, bugs, tenths // 10,
                               tenths % 10)
                 FROM developers WHERE scope IS NOT DISTINCT FROM s.scope),
                'Aucune donnée') AS top_developer,
       (SELECT string_agg(name, '' ORDER BY name) FROM systems
        WHERE scope IS NOT DISTINCT FROM s.scope) AS top_os,
       (SELECT string_agg(name, ', ' ORDER BY name) FROM categories
        WHERE scope IS NOT DISTINCT FROM s.scope) AS top_category
FROM scoped s
GROUP BY scope

-- with: facts
WITH grouped AS (
    SELECT *, unnest(['project', 'priority', 'total']) AS grouped_by,
           unnest([project_name, priority_name, NULL]) AS member
    FROM facts
),
scoped AS (
    SELECT *, {report_year: report_year, grouped_by: grouped_by, member: member} AS scope
    FROM (
        SELECT *, NULL::INTEGER AS report_year FROM grouped
        UNION ALL
        SELECT *, 2025 FROM grouped
        WHERE date_submitted_id IN (SELECT date_id FROM dim_calendar WHERE cal_year = 2025)
        UNION ALL BY NAME
        SELECT unnest([2025, NULL]) AS report_year, 'total' AS grouped_by
    )
),
numbers AS (
    SELECT scope, nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
           current_bugs AS bugs_created, nullif(count(bug_id), 0) AS history_rows,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND assignee_id <> 0), 0)
               AS assigned_bugs,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND NOT resolved), 0) AS open_bugs,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved), 0) AS resolved_bugs,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND fixed), 0) AS fixed_bugs,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved AND assignee_id <> 0), 0)
               AS resolved_assigned_bugs,
           nullif(count(DISTINCT bug_id) FILTER (reproducibility_name = 'always'), 0)
               AS always_reproducible,
           if(current_bugs IS NULL, 0, resolved_bugs / current_bugs) AS correction_rate,
           if(current_bugs IS NULL, 0, always_reproducible / current_bugs) AS always_ratio,
           avg(fix_days) AS avg_resolution_days
    FROM scoped
    GROUP BY scope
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
),
texts AS (
    SELECT scope,
           coalesce(printf('%s : %d bugs (%d.%d d/bug)', username, bugs, tenths // 10, tenths % 10),
                    'Aucune donnée') AS top_developer,
           top_os, top_category
    FROM numbers
    LEFT JOIN developers USING (scope)
    LEFT JOIN (SELECT scope, string_agg(name, '' ORDER BY name) AS top_os
               FROM systems GROUP BY 1) USING (scope)
    LEFT JOIN (SELECT scope, string_agg(name, ', ' ORDER BY name) AS top_category
               FROM categories GROUP BY 1) USING (scope)
)
SELECT measure_name, scope.*, number_value, text_value
FROM (
    FROM (SELECT scope, COLUMNS(* EXCLUDE (scope))::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (number_value FOR measure_name IN (COLUMNS(* EXCLUDE (scope))))
    UNION ALL BY NAME
    FROM texts UNPIVOT INCLUDE NULLS (text_value FOR measure_name IN (COLUMNS(* EXCLUDE (scope))))
)

-- with: facts, latest_bugs
WITH placed AS (
    SELECT *, date_submitted_id AS date_id, if(is_current, bug_id, NULL) AS current_bug,
           resolution_name = 'fixed' AS is_fixed, if(is_current, updated - submitted, NULL) AS age,
           if(bug_fact_key IN (SELECT bug_fact_key FROM latest_bugs), bug_id, NULL) AS latest_bug
    FROM facts
    UNION ALL BY NAME
    SELECT date_updated_id AS date_id, if(closed, bug_id, NULL) AS closed_by_then FROM facts
),
scoped AS (
    SELECT placed.*, unnest([coalesce(c.cal_year, 1900), NULL]) AS scope
    FROM placed LEFT JOIN dim_calendar c USING (date_id)
    UNION ALL BY NAME SELECT NULL::INTEGER AS scope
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
SELECT scope AS cal_year, nullif(count(DISTINCT bug_id), 0) AS all_bugs,
       count(bug_id) AS history_rows,
       nullif(count(DISTINCT current_bug), 0) AS current_bugs, current_bugs AS created_bugs,
       nullif(count(DISTINCT current_bug) FILTER (assignee_id <> 0), 0) AS assigned_bugs,
       count(DISTINCT nullif(reporter_id, 0)) AS reporters,
       nullif(count(DISTINCT current_bug) FILTER (NOT resolved), 0) AS open_bugs,
       nullif(count(DISTINCT current_bug) FILTER (resolved), 0) AS resolved_bugs,
       nullif(count(DISTINCT current_bug) FILTER (fixed), 0) AS fixed_bugs,
       nullif(count(DISTINCT current_bug) FILTER (resolution_name = 'reopened'), 0)
           AS reopened_bugs,
       nullif(count(DISTINCT current_bug) FILTER (resolved AND assignee_id <> 0), 0)
           AS resolved_by_developer,
       if(current_bugs IS NULL, 0, resolved_bugs / current_bugs) AS correction_rate,
       avg(fix_days) AS avg_resolution_days,
       nullif(count(DISTINCT bug_id) FILTER (reproducibility_name = 'always'), 0)
           AS always_reproducible,
       if(current_bugs IS NULL, 0, always_reproducible / current_bugs) AS always_reproducible_ratio,
       nullif(count(DISTINCT current_bug) FILTER (closed), 0) AS closed_bugs,
       nullif(count(DISTINCT current_bug) FILTER (NOT closed), 0) AS unclosed_bugs,
       if(closed_bugs IS NULL, 0, unclosed_bugs / closed_bugs) AS open_closed_ratio,
       avg(age) FILTER (closed) AS avg_closure_days, all_bugs AS created_trend,
       nullif(count(DISTINCT closed_by_then), 0) AS resolved_trend,
       nullif(count(DISTINCT bug_id) FILTER (version_fixed_id <> 0), 0) AS fixed_in_version,
       if(all_bugs IS NULL, 0, fixed_in_version / all_bugs) AS version_fix_ratio,
       nullif(count(DISTINCT bug_id) FILTER (is_fixed), 0) AS ever_fixed_bugs,
       ever_fixed_bugs AS ever_fixed_by_assignee,
       current_bugs - count(DISTINCT current_bug) FILTER (is_fixed) AS unfixed_bugs,
       count(latest_bug) AS kpi_total, count(latest_bug) FILTER (is_fixed) AS kpi_fixed,
       count(latest_bug) FILTER (status_name IN ('new', 'open')) AS kpi_open,
       100 * kpi_fixed / greatest(kpi_total, 1) AS kpi_fix_rate,
       avg(age) FILTER (is_fixed AND latest_bug IS NOT NULL) AS kpi_resolution_days,
       100 * count(latest_bug) FILTER (assignee_id <> 0) / greatest(kpi_total, 1)
           AS kpi_assigned_rate,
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

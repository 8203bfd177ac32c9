-- with: facts
SELECT project_name, nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
       count(*) AS history_rows,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND assignee_id <> 0), 0) AS assigned_bugs,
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
FROM facts
GROUP BY ROLLUP (project_name)

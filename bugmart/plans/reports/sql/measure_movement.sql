-- with: facts
WITH counts AS (
    SELECT project_name,
           nullif(count(DISTINCT bug_id) FILTER (was_valid), 0) AS all_before,
           nullif(count(DISTINCT bug_id) FILTER (was_valid AND NOT resolved), 0) AS open_before,
           nullif(count(DISTINCT bug_id) FILTER (was_valid AND resolved), 0) AS done_before,
           nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS all_now,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND NOT resolved), 0) AS open_now,
           nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved), 0) AS done_now
    FROM (SELECT *, 20250518 BETWEEN start_date_id AND coalesce(end_date_id, 20250518) AS was_valid
          FROM facts)
    GROUP BY ROLLUP (project_name)
)
SELECT project_name, open_before AS open_bugs_before, open_now AS open_bugs,
       coalesce(open_now - open_before, open_now, -open_before) AS open_bugs_change,
       done_before AS resolved_bugs_before, done_now AS resolved_bugs,
       coalesce(done_now - done_before, done_now, -done_before) AS resolved_bugs_change,
       if(all_before IS NULL, 0, done_before / all_before) AS correction_rate_before,
       if(all_now IS NULL, 0, done_now / all_now) AS correction_rate,
       coalesce(correction_rate - correction_rate_before, correction_rate, -correction_rate_before)
           AS correction_rate_change
FROM counts

-- with: facts, os_families
-- The default request.
WITH placed AS (
    SELECT *, coalesce((SELECT cal_year FROM dim_calendar WHERE date_id = date_submitted_id), 1900)
                  AS submitted_year,
           coalesce((SELECT cal_year FROM dim_calendar WHERE date_id = date_updated_id), 1900)
               AS updated_year
    FROM facts JOIN os_families USING (os_name)
),
by_role AS (
    SELECT *, submitted_year AS cal_year, true AS by_submission FROM placed
    UNION ALL SELECT *, updated_year, false FROM placed
)
SELECT os_family, cal_year,
       nullif(count(DISTINCT bug_id) FILTER (by_submission AND is_current), 0) AS created_bugs,
       nullif(count(DISTINCT bug_id) FILTER (by_submission AND is_current AND NOT resolved), 0)
           AS open_bugs,
       if(created_bugs IS NULL, 0,
          nullif(count(DISTINCT bug_id) FILTER (by_submission AND is_current AND resolved), 0)
              / created_bugs) AS correction_rate,
       nullif(count(DISTINCT bug_id) FILTER (NOT by_submission AND closed), 0) AS resolved_trend
FROM by_role
GROUP BY os_family, ROLLUP (cal_year)

-- with: latest_bugs
SELECT submit_year, count(*) AS total_bugs,
       count(*) FILTER (resolution_name = 'fixed') AS fixed_bugs,
       count(*) FILTER (status_name IN ('new', 'open')) AS open_bugs,
       100 * fixed_bugs / greatest(total_bugs, 1) AS fix_rate_pct,
       avg(updated - submitted) FILTER (resolution_name = 'fixed') AS avg_resolution_days,
       100 * count(*) FILTER (assignee_id <> 0) / greatest(total_bugs, 1) AS assigned_rate_pct
FROM (SELECT *, coalesce(year(submitted), 1900)::INTEGER AS submit_year FROM latest_bugs)
GROUP BY ROLLUP (submit_year)

-- with: latest_bugs
WITH weeks AS (
    SELECT *, unnest(range(1, 13)) AS week_no
    FROM (SELECT DISTINCT project_name,
                 (SELECT date_trunc('week', max(started))::DATE FROM facts) AS monday
          FROM latest_bugs)
    WHERE monday IS NOT NULL
),
counted AS (
    SELECT w.project_name, monday, week_no, count(bug_id) AS bugs
    FROM weeks w
    LEFT JOIN latest_bugs b ON b.project_name = w.project_name
         AND date_trunc('week', submitted)::DATE = monday + (7 * (week_no - 13))::INTEGER
    GROUP BY ALL
),
fitted AS (
    SELECT project_name, monday, regr_slope(bugs, week_no) AS slope,
           regr_intercept(bugs, week_no) AS base
    FROM counted GROUP BY ALL
)
SELECT project_name, monday + 7 * (week_no - 13) AS week_start,
       round(greatest(base + slope * week_no, 0), 4) AS forecast_bugs,
       round(slope, 4) + 0 AS weekly_slope
FROM (SELECT *, unnest([13, 14, 15, 16]) AS week_no FROM fitted)

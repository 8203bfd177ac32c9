-- with: latest_bugs
SELECT project_name,
       CASE WHEN submitted IS NULL THEN 'unknown' WHEN today - submitted > 365 THEN 'over 365'
            WHEN today - submitted > 90 THEN '91-365' WHEN today - submitted > 30 THEN '31-90'
            ELSE '0-30' END AS age_band,
       count(*) AS open_bugs, count(*) FILTER (assignee_id = 0) AS unassigned_bugs,
       avg(today - updated) AS avg_idle_days
FROM (SELECT *, (SELECT max(started) FROM facts) AS today FROM latest_bugs WHERE NOT resolved)
GROUP BY project_name, age_band

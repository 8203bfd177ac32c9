-- with: latest_bugs
WITH counted AS (
    SELECT project_name, date_trunc('month', submitted)::DATE AS month_start, count(*) AS bugs
    FROM latest_bugs WHERE submitted IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT project_name, month_start, coalesce(bugs, 0) AS bugs_created
    FROM (SELECT project_name,
                 unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                     AS month_start
          FROM counted GROUP BY project_name)
    LEFT JOIN counted USING (project_name, month_start)
)
SELECT m.*,
       (sum(m.bugs_created) OVER (PARTITION BY m.project_name ORDER BY m.month_start))::BIGINT
           AS running_total,
       e.bugs_created AS year_earlier
FROM months m
LEFT JOIN months e ON e.project_name = m.project_name
    AND e.month_start + INTERVAL 1 YEAR = m.month_start

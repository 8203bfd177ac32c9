-- with: facts
WITH best AS (
    SELECT submit_year, submit_month, category_name, count(DISTINCT bug_id) AS bugs
    FROM (SELECT *, coalesce(year(submitted), 1900)::INTEGER AS submit_year,
                 coalesce(month(submitted), 1)::INTEGER AS submit_month
          FROM facts WHERE is_current)
    GROUP BY category_name, ROLLUP (submit_year, submit_month)
    QUALIFY bugs = max(bugs) OVER (PARTITION BY submit_year, submit_month)
)
SELECT submit_year, submit_month,
       string_agg(category_name, ', ' ORDER BY category_name) AS top_category,
       max(bugs) AS bugs_created
FROM (FROM best UNION ALL SELECT NULL, NULL, NULL, NULL)
GROUP BY submit_year, submit_month

-- with: cleaned_rows, facts
WITH dated AS (
    SELECT date_trunc('week', started)::DATE AS week_start, true AS is_stored,
           NULL AS delay FROM facts
    UNION ALL
    SELECT date_trunc('week', snapshot_date)::DATE, false, fetched_at::DATE - snapshot_date
    FROM cleaned_rows
),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM dated
)
SELECT week_start, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS waiting_rows,
       CASE WHEN stored_rows > 0 AND waiting_rows > 0 THEN 'resent' WHEN stored_rows > 0
           THEN 'loaded'
            WHEN waiting_rows > 0 THEN 'waiting' ELSE 'missing' END AS coverage,
       max(delay)::INTEGER AS max_delay_days
FROM weeks LEFT JOIN dated USING (week_start)
GROUP BY week_start

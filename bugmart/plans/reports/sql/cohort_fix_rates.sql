-- with: latest_bugs
SELECT date_trunc('month', submitted)::DATE AS cohort_month, count(*) AS bugs,
       count(*) FILTER (fix_days <= 7) / bugs AS fixed_7_share,
       count(*) FILTER (fix_days <= 30) / bugs AS fixed_30_share,
       count(*) FILTER (fix_days <= 90) / bugs AS fixed_90_share
FROM latest_bugs
WHERE submitted IS NOT NULL
GROUP BY cohort_month

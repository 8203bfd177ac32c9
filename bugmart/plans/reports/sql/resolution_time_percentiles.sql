-- with: facts
SELECT severity_name, count(*) AS fixed_rows, avg(fix_days) AS avg_days,
       list_sort(list(fix_days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(fix_days))[(9 * count(*) + 9) // 10] AS p90_days, max(fix_days) AS max_days
FROM facts
WHERE fix_days IS NOT NULL
GROUP BY ROLLUP (severity_name)
HAVING count(*) > 0

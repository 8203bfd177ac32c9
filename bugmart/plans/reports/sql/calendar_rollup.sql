-- with: facts
SELECT (3 - bit_count(grouping(y, m, d)))::INTEGER AS depth, y AS cal_year, m AS cal_month,
       d AS cal_day,
       count(*) AS history_rows, nullif(count(DISTINCT bug_id), 0) AS all_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved), 0) AS resolved_bugs
FROM (SELECT facts.*, coalesce(cal_year, 1900) AS y, coalesce(cal_month, 1) AS m,
             coalesce(cal_day, 1) AS d
      FROM facts LEFT JOIN dim_calendar ON date_id = date_submitted_id)
GROUP BY ROLLUP (y, m, d)

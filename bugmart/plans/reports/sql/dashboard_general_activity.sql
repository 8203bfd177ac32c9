-- with: report_year_facts
SELECT cal_month AS submit_month, count(*) AS history_rows,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS bugs_created,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND NOT resolved), 0) AS open_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND resolved), 0) AS resolved_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND fixed), 0) AS fixed_bugs,
       if(bugs_created IS NULL, 0, resolved_bugs / bugs_created) AS correction_rate
FROM report_year_facts
GROUP BY ROLLUP (cal_month)

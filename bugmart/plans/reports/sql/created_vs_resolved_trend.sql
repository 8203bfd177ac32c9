-- with: facts
SELECT coalesce(c.cal_year, 1900) AS cal_year, coalesce(c.cal_month, 1) AS cal_month,
       nullif(count(DISTINCT bug_id) FILTER (date_role = 'date_submitted_id'), 0) AS bugs_created,
       nullif(count(DISTINCT bug_id) FILTER (date_role = 'date_updated_id' AND closed), 0)
           AS bugs_resolved,
       nullif(count(*) FILTER (date_role = 'start_date_id'), 0) AS versions_started,
       nullif(count(*) FILTER (date_role = 'end_date_id'), 0) AS versions_ended
FROM (FROM facts UNPIVOT (date_id FOR date_role IN
                          (date_submitted_id, date_updated_id, start_date_id, end_date_id)))
LEFT JOIN dim_calendar c USING (date_id)
GROUP BY 1, 2

-- with: spelled_facts
SELECT bug_fact_key, bug_id, is_current, summary,
       (SELECT cal_date FROM dim_calendar WHERE date_id = start_date_id) AS start_date,
       (SELECT cal_date FROM dim_calendar WHERE date_id = end_date_id) AS end_date,
       (SELECT cal_date FROM dim_calendar WHERE date_id = date_submitted_id) AS submitted_date,
       (SELECT cal_date FROM dim_calendar WHERE date_id = date_updated_id) AS updated_date,
       COLUMNS('_name$|os_platform|os_version')
FROM spelled_facts

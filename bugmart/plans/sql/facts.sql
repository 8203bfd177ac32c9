-- with: spelled_facts
-- Every fact with comparable names, its dates and its outcome.
SELECT *,
       resolution_name IN ('fixed', 'resolved', 'won''t fix', 'unable to reproduce',
                           'no change required') AS resolved,
       resolution_name IN ('fixed', 'resolved') AS fixed,
       resolution_name IN ('fixed', 'closed', 'resolved', 'verified') AS closed,
       CASE WHEN is_current AND fixed AND updated >= submitted
            THEN if(updated = submitted, 1, updated - submitted) END::INTEGER AS fix_days
FROM (
    SELECT COLUMNS('_id$|_key$|is_current|summary'),
           coalesce(lower(rtrim(COLUMNS('_name$|os_platform|os_version'), ' ')), 'unknown'),
           try(make_date(start_date_id // 10000, start_date_id // 100 % 100,
                         start_date_id % 100)) AS started,
           try(make_date(date_submitted_id // 10000, date_submitted_id // 100 % 100,
                         date_submitted_id % 100)) AS submitted,
           try(make_date(date_updated_id // 10000, date_updated_id // 100 % 100,
                         date_updated_id % 100)) AS updated
    FROM spelled_facts
)

-- with: facts, versions
WITH bad AS (SELECT * FROM versions QUALIFY started = max(started) OVER ())
SELECT f.bug_fact_key, f.bug_id, f.start_date_id,
       if(bad.bug_id IS NULL, f.end_date_id, bad.end_date_id) AS end_date_id,
       coalesce(bad.is_current, f.is_current) AS is_current,
       if(bad.bug_id IS NULL, 'kept', 'extended') AS action
FROM facts f
LEFT JOIN bad ON bad.bug_id = f.bug_id
             AND f.end_date_id = strftime(bad.started - 1, '%Y%m%d')::BIGINT
WHERE f.start_date_id NOT IN (SELECT start_date_id FROM bad)

-- with: versions
SELECT a.bug_fact_key, a.bug_id, a.start_date_id,
       strftime(b.started - 1, '%Y%m%d')::BIGINT AS end_date_id,
       a.is_last AS is_current,
       a.is_last <> a.is_current
           OR a.end_date_id IS DISTINCT FROM strftime(b.started - 1, '%Y%m%d')::BIGINT
               AS was_changed,
       (SELECT count(*) - 1 FROM fact_bug f
        WHERE f.bug_id = a.bug_id AND f.start_date_id = a.start_date_id) AS dropped_repeats
FROM versions a LEFT JOIN versions b ON b.bug_id = a.bug_id AND b.n = a.n + 1

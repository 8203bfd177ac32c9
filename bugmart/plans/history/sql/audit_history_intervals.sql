-- with: versions
WITH counts AS (
    SELECT bug_id, count(*) AS history_rows, count(*) FILTER (is_current) AS current_rows,
           count(*) - count(DISTINCT start_date_id) AS repeated_starts,
           count(*) FILTER (end_date_id < start_date_id) AS inverted_rows
    FROM fact_bug GROUP BY bug_id
),
joints AS (
    SELECT a.bug_id, a.end_date_id IS NULL OR a.end_date_id >= b.start_date_id AS is_overlap,
           a.end_date_id < strftime(b.started - 1, '%Y%m%d')::BIGINT AS is_gap
    FROM versions a JOIN versions b ON b.bug_id = a.bug_id AND b.n = a.n + 1
)
SELECT counts.*, count(*) FILTER (is_overlap) AS overlap_count,
       count(*) FILTER (is_gap) AS gap_count
FROM counts LEFT JOIN joints USING (bug_id)
GROUP BY ALL
HAVING current_rows <> 1 OR greatest(repeated_starts, inverted_rows, overlap_count, gap_count) > 0

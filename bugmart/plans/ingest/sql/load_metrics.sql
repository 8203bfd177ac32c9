-- with: judged_rows, staged_versions
WITH placed AS (
    SELECT snapshot_date,
           EXISTS (FROM (SELECT bug_id, start_date_id FROM fact_bug
                         UNION SELECT bug_id, start_date_id FROM staged_versions) e
                   WHERE e.bug_id = s.bug_id AND e.start_date_id < s.start_date_id) AS closing,
           EXISTS (FROM fact_bug f
                   WHERE f.bug_id = s.bug_id AND f.start_date_id = s.start_date_id) AS replacing
    FROM staged_versions s
    UNION ALL BY NAME
    SELECT snapshot_date, true AS is_raw, reason FROM judged_rows
)
SELECT snapshot_date, count(is_raw) AS raw_rows, count(reason) AS rejected_rows,
       count(is_raw) - count(reason) - count(closing) AS repeated_rows,
       count(closing) AS inserted_rows,
       count(*) FILTER (closing) AS closing_rows, count(*) FILTER (replacing) AS replacing_rows,
       count(*) FILTER (NOT closing AND NOT replacing) AS first_rows
FROM placed
GROUP BY snapshot_date

-- with: staged_rows
SELECT s.bug_id, strftime(s.snapshot_date, '%Y%m%d')::BIGINT AS start_date_id,
       strftime(min(o.snapshot_date) FILTER (o.snapshot_date > s.snapshot_date) - 1,
           '%Y%m%d')::BIGINT
           AS end_date_id,
       bool_and(o.snapshot_date <= s.snapshot_date) AS is_current,
       (count(*) FILTER (o.snapshot_date <= s.snapshot_date))::INTEGER AS version_no,
       s.summary, s.assignee_name, s.status_name, s.resolution_name
FROM staged_rows s JOIN staged_rows o USING (bug_id)
GROUP BY ALL

-- with: staged_versions
SELECT snapshot_date, count(*) AS bugs,
       count(DISTINCT v.reporter_name) FILTER (v.reporter_name <> 'unknown') AS reporters,
       count(*) FILTER (v.assignee_name <> 'unknown') AS assigned_bugs,
       assigned_bugs / bugs AS assigned_share,
       count(*) FILTER (v.view_status_name = 'public') / bugs AS public_share,
       count(*) FILTER (v.resolution_name = 'fixed') / bugs AS fixed_share,
       min(date_submitted::DATE) AS first_submitted, max(date_submitted::DATE) AS last_submitted
FROM staged_versions v JOIN staged_rows USING (snapshot_date, bug_id)
GROUP BY snapshot_date

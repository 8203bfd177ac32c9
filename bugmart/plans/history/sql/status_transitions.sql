-- with: versions
SELECT a.status_name AS from_status, b.status_name AS to_status, count(*) AS transitions,
       count(DISTINCT a.bug_id) AS bugs,
       transitions / sum(transitions) OVER (PARTITION BY from_status) AS share,
       avg(b.started - a.started) AS avg_gap_days
FROM versions a JOIN versions b ON b.bug_id = a.bug_id AND b.n = a.n + 1
GROUP BY from_status, to_status

-- with: latest_bugs
WITH lasting AS (
    SELECT severity_name, resolved,
           (if(resolved, updated, (SELECT max(started) FROM facts)) - submitted)::INTEGER
               AS duration_days
    FROM latest_bugs
),
steps AS (
    SELECT severity_name, duration_days,
           (SELECT count(*) FROM lasting o
            WHERE o.severity_name = l.severity_name AND o.duration_days >= l.duration_days)
                AS at_risk,
           count(*) AS resolved_bugs
    FROM lasting l WHERE resolved AND duration_days >= 0
    GROUP BY severity_name, duration_days
)
SELECT *, product(1 - resolved_bugs / at_risk)
           OVER (PARTITION BY severity_name ORDER BY duration_days)
              AS survival
FROM steps

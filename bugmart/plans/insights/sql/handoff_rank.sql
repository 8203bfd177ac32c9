-- with: versions
WITH RECURSIVE handoffs AS (
    SELECT a.assignee_id AS giver, b.assignee_id AS taker
    FROM versions a JOIN versions b ON b.bug_id = a.bug_id AND b.n = a.n + 1
    WHERE a.assignee_id <> b.assignee_id AND 0 NOT IN (a.assignee_id, b.assignee_id)
),
scores AS (
    SELECT 0 AS step, assignee_id, count(*) FILTER (takes) AS handoffs_in,
           count(*) FILTER (NOT takes) AS handoffs_out, 1 / count(*) OVER () AS score
    FROM (SELECT unnest([giver, taker]) AS assignee_id,
                 unnest([false, true]) AS takes FROM handoffs)
    GROUP BY assignee_id
    UNION ALL
    SELECT step + 1, assignee_id, handoffs_in, handoffs_out,
           (0.15 + 0.85 * sum(if(handoffs_out = 0, score, 0)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT taker, sum(score / handoffs_out) AS received
               FROM handoffs JOIN scores ON assignee_id = giver GROUP BY taker)
                   ON taker = assignee_id
    WHERE step < 20
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20

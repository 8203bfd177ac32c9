-- with: judged_rows
WITH conflicting AS (SELECT * FROM judged_rows WHERE reason = 'conflict'),
differing AS (
    SELECT snapshot_date, bug_id, name
    FROM (SELECT snapshot_date, bug_id,
                 coalesce(COLUMNS(* EXCLUDE (snapshot_date, bug_id))::VARCHAR, '')
          FROM (SELECT snapshot_date, bug_id, v.* FROM conflicting))
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_date, bug_id))))
    GROUP BY ALL HAVING count(DISTINCT cell) > 1
)
SELECT snapshot_date, bug_id, count(DISTINCT v) AS variants, count(*) AS raw_rows,
       (SELECT string_agg(name, ',' ORDER BY name) FROM differing d
        WHERE d.snapshot_date = c.snapshot_date AND d.bug_id = c.bug_id) AS differing_columns
FROM conflicting c
GROUP BY snapshot_date, bug_id

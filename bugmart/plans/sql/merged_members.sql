-- with: members, staged_names
-- Stored members, and new ones numbered after them by first snapshot and name.
WITH seen AS (
    SELECT dimension, match_name, min(snapshot_date) AS first_seen,
           first(name ORDER BY snapshot_date, name) AS spelling
    FROM staged_names GROUP BY ALL
)
SELECT dimension, match_name, id AS stored_id,
       coalesce(id, greatest(max(id) OVER (PARTITION BY dimension), 0)
                    + row_number()
                        OVER (PARTITION BY dimension, id ORDER BY first_seen, match_name))
           AS member_id,
       coalesce(name, spelling) AS member_name, first_seen
FROM members FULL JOIN seen USING (dimension, match_name)
WHERE id IS NOT NULL OR match_name <> 'unknown'

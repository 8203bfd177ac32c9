-- with: staged_rows
WITH cells AS (
    FROM (SELECT snapshot_date AS day, bug_id,
                 coalesce(lower(rtrim(COLUMNS(* EXCLUDE (snapshot_date, bug_id))::VARCHAR, ' ')),
                     '')
          FROM staged_rows)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (day, bug_id))))
),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM staged_rows)
    QUALIFY previous_date IS NOT NULL
),
later AS (SELECT steps.*, bug_id, name, cell AS new FROM steps JOIN cells ON day = snapshot_date),
earlier AS (SELECT steps.*, bug_id, name, cell AS old FROM steps JOIN cells ON day = previous_date)
SELECT snapshot_date, bug_id, previous_date,
       CASE WHEN count(old) = 0 THEN 'added' WHEN count(new) = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       string_agg(name, ',' ORDER BY name) FILTER (old <> new) AS changed_columns
FROM later FULL JOIN earlier USING (snapshot_date, previous_date, bug_id, name)
WHERE old IS DISTINCT FROM new
GROUP BY snapshot_date, bug_id, previous_date

-- with: staged_versions, versions
WITH cells AS (
    FROM (
        SELECT snapshot_date, bug_id, is_stored,
               COLUMNS('_name$|os_platform|os_version|summary|^date_')::VARCHAR
        FROM (SELECT *, started AS snapshot_date, true AS is_stored FROM versions
              UNION ALL BY NAME SELECT *, false AS is_stored FROM staged_versions)
    )
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, bug_id, is_stored))))
)
SELECT snapshot_date, bug_id, column_name, max(cell) FILTER (is_stored) AS old_value,
       max(cell) FILTER (NOT is_stored) AS new_value
FROM cells
GROUP BY snapshot_date, bug_id, column_name
HAVING old_value <> new_value

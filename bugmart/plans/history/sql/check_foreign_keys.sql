-- with: members
WITH refs (fact_column, dimension) AS (
    VALUES ('start_date_id', 'calendar'), ('end_date_id', 'calendar'),
    ('date_submitted_id', 'calendar'),
           ('date_updated_id', 'calendar'), ('project_id', 'project'), ('reporter_id', 'user'),
           ('assignee_id', 'user'), ('priority_id', 'priority'), ('severity_id', 'severity'),
           ('reproducibility_id', 'reproducibility'), ('product_version_id', 'version'),
           ('version_fixed_id', 'version'), ('category_id', 'category'), ('os_id', 'os'),
           ('view_status_id', 'status'), ('status_id', 'status'), ('resolution_id', 'status')
),
known AS (
    SELECT *, true AS found
    FROM (SELECT dimension, id FROM members
          UNION ALL SELECT 'os', os_id FROM dim_os
          UNION ALL SELECT 'calendar', date_id FROM dim_calendar)
),
cells AS (
    FROM (SELECT * EXCLUDE (bug_id, is_current, summary) FROM fact_bug)
    UNPIVOT INCLUDE NULLS (id FOR fact_column IN (COLUMNS(* EXCLUDE (bug_fact_key))))
)
SELECT fact_column, count(bug_fact_key) - count(id) AS null_rows,
       count(*) FILTER (id = 0) AS unknown_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS orphan_keys,
       min(id) FILTER (found IS NULL) AS first_orphan
FROM refs LEFT JOIN cells USING (fact_column) LEFT JOIN known USING (dimension, id)
GROUP BY fact_column

-- with: staged_versions
WITH shares AS (
    SELECT snapshot_date AS day, column_name, value_text,
           count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS share
    FROM staged_versions
    UNPIVOT (value_text FOR column_name IN
             (priority_name, severity_name, category_name, os_name, status_name, resolution_name))
    GROUP BY snapshot_date, column_name, value_text
),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM staged_rows)
    QUALIFY previous_date IS NOT NULL
)
SELECT snapshot_date, column_name, previous_date,
       sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS drift,
       count(*) - count(earlier.share) AS new_values
FROM (FROM steps JOIN shares ON day = snapshot_date) later
FULL JOIN (FROM steps JOIN shares ON day = previous_date) earlier
    USING (snapshot_date, previous_date, column_name, value_text)
GROUP BY snapshot_date, column_name, previous_date

-- with: staged_versions
SELECT snapshot_date, column_name, value_text, count(*) AS bugs,
       bugs / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS share,
       (rank() OVER (PARTITION BY snapshot_date, column_name ORDER BY count(*) DESC))::INTEGER
           AS value_rank
FROM staged_versions
UNPIVOT (value_text FOR column_name IN
         (priority_name, severity_name, category_name, os_name, status_name, resolution_name))
GROUP BY snapshot_date, column_name, value_text
QUALIFY value_rank <= 3

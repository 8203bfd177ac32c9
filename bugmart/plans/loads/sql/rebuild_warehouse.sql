-- with: staged_versions, staged_names, staged_days
SELECT 'fact_bug' AS table_name, count(*) AS row_count, count(DISTINCT bug_id) AS current_rows
FROM staged_rows
UNION ALL
SELECT 'dim_calendar', count(*) + 1, NULL FROM staged_days
UNION ALL
SELECT 'dim_os', count(*), NULL
FROM (SELECT os_platform, os_name, os_version FROM staged_versions
      UNION SELECT 'unknown', 'unknown', 'unknown')
UNION ALL
SELECT 'dim_' || dimension, count(*), NULL
FROM (SELECT dimension, match_name FROM staged_names
      UNION SELECT unnest(['project', 'user', 'version', 'category', 'status', 'priority',
          'severity',
                           'reproducibility']), 'unknown')
GROUP BY dimension

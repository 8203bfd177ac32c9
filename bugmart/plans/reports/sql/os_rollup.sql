-- with: facts
SELECT (3 - bit_count(grouping(os_platform, os_name, os_version)))::INTEGER AS depth,
       os_platform, os_name, os_version, count(*) AS history_rows,
       nullif(count(DISTINCT bug_id), 0) AS all_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
       nullif(count(DISTINCT bug_id) FILTER (reproducibility_name = 'always'), 0)
           AS always_reproducible,
       if(current_bugs IS NULL, 0, always_reproducible / current_bugs) AS always_ratio
FROM facts
GROUP BY ROLLUP (os_platform, os_name, os_version)

-- with: facts
SELECT product_version_name, version_fixed_name, count(DISTINCT bug_id) AS fixed_bugs,
       fixed_bugs / any_value(all_fixes) AS share_of_fixes, avg(fix_days) AS avg_resolution_days
FROM (SELECT *, count(DISTINCT bug_id) OVER (PARTITION BY product_version_name) AS all_fixes
      FROM facts WHERE is_current AND fixed)
GROUP BY product_version_name, version_fixed_name

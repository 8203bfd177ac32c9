-- with: facts, os_families
SELECT os_family, count(DISTINCT bug_id) AS current_bugs,
       current_bugs / (SELECT count(DISTINCT bug_id) FROM fact_bug WHERE is_current) AS share,
       count(DISTINCT os_name) AS os_names
FROM facts JOIN os_families USING (os_name)
WHERE is_current
GROUP BY os_family

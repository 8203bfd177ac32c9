WITH reported AS (
    SELECT product_version_id AS version_id, count(DISTINCT bug_id) AS reported_bugs
    FROM fact_bug GROUP BY 1
),
contained AS (
    SELECT version_fixed_id AS version_id,
           if(version_fixed_id = 0, NULL, count(DISTINCT bug_id)) AS fixed_in_bugs
    FROM fact_bug GROUP BY 1
)
SELECT version_id, version_name, reported_bugs, fixed_in_bugs,
       if(reported_bugs IS NULL, 0, fixed_in_bugs / reported_bugs) AS fix_ratio
FROM reported FULL JOIN contained USING (version_id) LEFT JOIN dim_version USING (version_id)

-- with: report_year_facts
WITH reported AS (
    SELECT product_version_name AS version_name, count(DISTINCT bug_id) AS bugs_created,
           nullif(count(DISTINCT bug_id) FILTER (resolved), 0) AS bugs_resolved
    FROM report_year_facts WHERE is_current GROUP BY 1
),
contained AS (
    SELECT version_fixed_name AS version_name,
           nullif(count(DISTINCT bug_id) FILTER (fixed), 0) AS fixes_contained
    FROM report_year_facts WHERE is_current GROUP BY 1
)
SELECT version_name, bugs_created, bugs_resolved,
       if(bugs_created IS NULL, 0, bugs_resolved / bugs_created) AS correction_rate,
       fixes_contained,
       if(bugs_created IS NULL, NULL, rank() OVER (ORDER BY bugs_created DESC)) AS created_rank,
       if(fixes_contained IS NULL, NULL, rank() OVER (ORDER BY fixes_contained DESC)) AS fixes_rank
FROM reported FULL JOIN contained USING (version_name)

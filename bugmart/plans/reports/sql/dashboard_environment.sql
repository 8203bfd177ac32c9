-- with: report_year_facts
SELECT os_name, current_bugs,
       if(os_name IS NULL OR current_bugs IS NULL, NULL,
          rank() OVER (PARTITION BY os_name IS NULL ORDER BY current_bugs DESC)) AS os_rank,
       always_reproducible,
       if(current_bugs IS NULL, 0, always_reproducible / current_bugs) AS always_ratio
FROM (
    SELECT os_name, nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
           nullif(count(DISTINCT bug_id) FILTER (reproducibility_name = 'always'), 0)
               AS always_reproducible
    FROM report_year_facts
    GROUP BY ROLLUP (os_name)
)

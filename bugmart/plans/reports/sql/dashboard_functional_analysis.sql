-- with: report_year_facts
WITH categories AS (
    SELECT category_name, count(DISTINCT bug_id) AS bugs_created,
           nullif(count(DISTINCT bug_id) FILTER (NOT resolved), 0) AS open_bugs,
           nullif(count(DISTINCT bug_id) FILTER (fixed), 0) AS fixed_bugs
    FROM report_year_facts WHERE is_current GROUP BY 1
),
severities AS (
    SELECT category_name, severity_name, count(DISTINCT bug_id) AS bugs
    FROM report_year_facts WHERE is_current GROUP BY 1, 2
    QUALIFY bugs = max(bugs) OVER (PARTITION BY category_name)
)
SELECT category_name, bugs_created, rank() OVER (ORDER BY bugs_created DESC) AS created_rank,
       open_bugs, fixed_bugs, if(fixed_bugs IS NULL, 0, open_bugs / fixed_bugs) AS open_to_fixed,
       (SELECT string_agg(severity_name, ', ' ORDER BY severity_name) FROM severities s
        WHERE s.category_name = c.category_name) AS top_severities
FROM categories c

-- with: facts
-- Each bug's current row.
SELECT * FROM facts WHERE is_current
QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY bug_fact_key DESC) = 1

-- with: facts
-- One row per bug and known start, numbered within the bug.
SELECT *, row_number() OVER (PARTITION BY bug_id ORDER BY started) AS n,
       started = max(started) OVER (PARTITION BY bug_id) AS is_last
FROM (SELECT * FROM facts WHERE started IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY bug_id, started ORDER BY bug_fact_key DESC) = 1)

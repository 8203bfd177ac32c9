-- with: facts
SELECT assignee_id, nullif(count(DISTINCT bug_id), 0) AS all_bugs,
       nullif(count(DISTINCT bug_id) FILTER (resolution_name = 'fixed'), 0) AS ever_fixed_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current AND resolution_name = 'reopened'), 0)
           AS reopened_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0)
           - count(DISTINCT bug_id) FILTER (is_current AND resolution_name = 'fixed')
               AS unfixed_bugs
FROM facts
GROUP BY ROLLUP (assignee_id)

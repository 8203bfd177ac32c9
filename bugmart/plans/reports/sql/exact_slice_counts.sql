-- with: facts
WITH judged AS (
    SELECT *, severity_name IN ('major', 'crash', 'block') AS severe,
           status_name IN ('new', 'open') AS is_open,
           coalesce(year(submitted), 1900) BETWEEN 2023 AND 2025 AS recent,
           unnest([project_name, NULL]) AS scope
    FROM facts
),
sliced AS (
    SELECT *, unnest(['all', if(severe, 'severe', NULL), if(is_open, 'open', NULL),
                      if(recent, 'recent', NULL),
                      if(severe AND is_open AND recent, 'combined', NULL)]) AS slice_name
    FROM judged
    UNION ALL BY NAME
    SELECT unnest(['all', 'severe', 'open', 'recent', 'combined']) AS slice_name
)
SELECT slice_name, scope AS project_name, nullif(count(bug_id), 0) AS history_rows,
       nullif(count(DISTINCT bug_id), 0) AS all_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
       nullif(count(DISTINCT reporter_id) FILTER (reporter_id <> 0), 0) AS reporters
FROM sliced
WHERE slice_name IS NOT NULL
GROUP BY slice_name, scope

-- with: loaded_facts
WITH judged AS (
    SELECT *, severity_name IN ('major', 'crash', 'block') AS severe,
           status_name IN ('new', 'open') AS is_open,
           year(try(make_date(date_submitted_id // 10000, date_submitted_id // 100 % 100,
                              date_submitted_id % 100))) BETWEEN 2023 AND 2025 AS recent,
           unnest([project_name, NULL]) AS scope
    FROM loaded_facts
)
SELECT slice_name, scope AS project_name, nullif(count(bug_id), 0) AS history_rows,
       nullif(count(DISTINCT bug_id), 0) AS all_bugs,
       nullif(count(DISTINCT bug_id) FILTER (is_current), 0) AS current_bugs,
       nullif(count(DISTINCT reporter), 0) AS reporters
FROM (VALUES ('all'), ('severe'), ('open'), ('recent'), ('combined')) slices (slice_name)
LEFT JOIN (
    -- A reporter is told by key, or by name if the load has yet to give one.
    SELECT judged.*,
           nullif(coalesce(stored.reporter_id::TEXT, known.user_id::TEXT,
                           'new ' || nullif(reporter_name, 'unknown')), '0') AS reporter
    FROM judged
    LEFT JOIN fact_bug stored ON stored.bug_fact_key = stored_key
    LEFT JOIN (SELECT lower(rtrim(username, ' ')) AS name, min(user_id) AS user_id
               FROM dim_user GROUP BY name) known ON known.name = reporter_name
) ON CASE slice_name WHEN 'all' THEN true WHEN 'severe' THEN severe WHEN 'open' THEN is_open
                     WHEN 'recent' THEN recent ELSE severe AND is_open AND recent END
GROUP BY slice_name, scope

-- with: versions
WITH stretches AS (
    SELECT *, n - row_number() OVER (PARTITION BY bug_id, summary, state ORDER BY n) AS stretch
    FROM (SELECT *, [date_submitted_id, date_updated_id, project_id, reporter_id, assignee_id,
                     priority_id,
                     severity_id, reproducibility_id, product_version_id, version_fixed_id,
                     category_id,
                     os_id, view_status_id, status_id, resolution_id] AS state
          FROM versions)
)
SELECT bug_id, min(start_date_id) AS start_date_id, arg_min(bug_fact_key, n) AS bug_fact_key,
       strftime(lead(min(started)) OVER (PARTITION BY bug_id ORDER BY min(n)) - 1, '%Y%m%d')::BIGINT
           AS end_date_id,
       bool_or(is_last) AS is_current, max(start_date_id) AS last_seen_date_id,
       count(*) AS merged_versions
FROM stretches
GROUP BY bug_id, summary, state, stretch

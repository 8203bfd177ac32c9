-- with: raw_rows, missing_markers
-- Every raw row with its cleaned values in v, and its fault if it has one.
SELECT *,
       CASE WHEN bug_id IS NULL THEN 'no_id'
            WHEN snapshot_date IS NULL THEN 'bad_date'
            WHEN long_columns IS NOT NULL THEN 'too_long' END AS fault
FROM (
    SELECT file_name, fetched_at, bug_id, summary AS raw_summary,
           CASE WHEN regexp_matches(file_name, '\d{4}-\d\d-\d\d')
                THEN try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE)
                ELSE fetched_at::DATE END AS snapshot_date,
           {project_name: filled[1], reporter_name: filled[2], assignee_name: filled[3],
            priority_name: lower(filled[4]), severity_name: lower(filled[5]),
            reproducibility_name: lower(filled[6]), product_version_name: filled[7],
            version_fixed_name: filled[8], category_name: lower(filled[9]),
            os_platform: filled[10], os_name: filled[11], os_version: filled[12],
            view_status_name: lower(filled[13]), status_name: lower(filled[14]),
            resolution_name: lower(filled[15]), summary: filled[16],
            date_submitted: parsed[1], date_updated: parsed[2]} AS v,
           nullif(concat_ws(',',
               if(length(assigned_to) > 100, 'assigned_to', NULL),
               if(length(category) > 100, 'category', NULL),
               if(length(fixed_in_version) > 100, 'fixed_in_version', NULL),
               if(length(os) > 100, 'os', NULL),
               if(length(os_version) > 100, 'os_version', NULL),
               if(length(platform) > 100, 'platform', NULL),
               if(length(priority) > 50, 'priority', NULL),
               if(length(product_version) > 100, 'product_version', NULL),
               if(length(project) > 255, 'project', NULL),
               if(length(reporter) > 100, 'reporter', NULL),
               if(length(reproducibility) > 100, 'reproducibility', NULL),
               if(length(resolution) > 50, 'resolution', NULL),
               if(length(severity) > 50, 'severity', NULL),
               if(length(status) > 50, 'status', NULL),
               if(length(summary) > 500, 'summary', NULL),
               if(length(view_status) > 50, 'view_status', NULL)), '') AS long_columns
    FROM (
        SELECT *,
               [if(text IS NULL OR list_contains(markers, text), 'Unknown', text)
                FOR text IN [project, reporter, assigned_to, priority, severity, reproducibility,
                             product_version, fixed_in_version, category, platform, os, os_version,
                             view_status, status, resolution, summary]] AS filled,
               [CASE WHEN regexp_full_match(text,
                   '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){1,2})?')
                     THEN try_strptime(text,
                         ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END
                FOR text IN [date_submitted, updated]] AS parsed
        FROM (SELECT *, (FROM missing_markers) AS markers FROM raw_rows)
    )
)

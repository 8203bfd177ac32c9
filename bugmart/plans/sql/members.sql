-- The stored members of all one-column dimensions.
SELECT *, lower(rtrim(name, ' ')) AS match_name
FROM (
    SELECT 'project' AS dimension, project_id AS id, project_name AS name FROM dim_project
    UNION ALL SELECT 'user', user_id, username FROM dim_user
    UNION ALL SELECT 'version', version_id, version_name FROM dim_version
    UNION ALL SELECT 'category', category_id, category_name FROM dim_category
    UNION ALL SELECT 'status', status_id, status_name FROM dim_status
    UNION ALL SELECT kind, rating_id, rating_name FROM dim_rating
              WHERE kind IN ('priority', 'severity', 'reproducibility')
)

-- Every fact with its members' names as stored.
SELECT f.*, p.project_name, r.username AS reporter_name, a.username AS assignee_name,
       pr.rating_name AS priority_name, se.rating_name AS severity_name,
       re.rating_name AS reproducibility_name, pv.version_name AS product_version_name,
       fv.version_name AS version_fixed_name, c.category_name, o.os_platform, o.os_name,
       o.os_version,
       vs.status_name AS view_status_name, st.status_name, rs.status_name AS resolution_name
FROM fact_bug f
LEFT JOIN dim_project p ON p.project_id = f.project_id
LEFT JOIN dim_user r ON r.user_id = f.reporter_id
LEFT JOIN dim_user a ON a.user_id = f.assignee_id
LEFT JOIN dim_rating pr ON pr.rating_id = f.priority_id AND pr.kind = 'priority'
LEFT JOIN dim_rating se ON se.rating_id = f.severity_id AND se.kind = 'severity'
LEFT JOIN dim_rating re ON re.rating_id = f.reproducibility_id AND re.kind = 'reproducibility'
LEFT JOIN dim_version pv ON pv.version_id = f.product_version_id
LEFT JOIN dim_version fv ON fv.version_id = f.version_fixed_id
LEFT JOIN dim_category c ON c.category_id = f.category_id
LEFT JOIN dim_os o ON o.os_id = f.os_id
LEFT JOIN dim_status vs ON vs.status_id = f.view_status_id
LEFT JOIN dim_status st ON st.status_id = f.status_id
LEFT JOIN dim_status rs ON rs.status_id = f.resolution_id

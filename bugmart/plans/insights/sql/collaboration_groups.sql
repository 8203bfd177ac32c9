WITH RECURSIVE links AS (
    SELECT reporter_id AS a, assignee_id AS b FROM fact_bug
    UNION SELECT assignee_id, reporter_id FROM fact_bug
),
labels (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT a, a FROM links WHERE a <> 0
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed JOIN links ON a = changed.user_id JOIN recurring.labels old
        ON old.user_id = b
    WHERE changed.group_id < old.group_id
    GROUP BY b
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels

-- with: judged_rows
SELECT file_name, fetched_at, bug_id, reason, long_columns, raw_summary AS summary
FROM judged_rows
WHERE reason IS NOT NULL

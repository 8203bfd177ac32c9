-- with: staged_rows
-- Staged rows with date keys, and with names in the form in which they are compared.
SELECT snapshot_date, bug_id, summary,
       strftime(snapshot_date, '%Y%m%d')::BIGINT AS start_date_id,
       coalesce(strftime(date_submitted, '%Y%m%d')::BIGINT, 0) AS date_submitted_id,
       coalesce(strftime(date_updated, '%Y%m%d')::BIGINT, 0) AS date_updated_id,
       lower(rtrim(COLUMNS('_name$|^os_'), ' '))
FROM staged_rows

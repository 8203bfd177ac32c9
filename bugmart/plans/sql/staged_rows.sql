-- with: judged_rows
-- One clean row per snapshot date and bug.
SELECT DISTINCT snapshot_date, bug_id, v.* FROM judged_rows WHERE reason IS NULL

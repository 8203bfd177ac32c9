-- with: staged_rows
SELECT * REPLACE (strftime(snapshot_date, '%Y-%m-%d') AS snapshot_date,
                  strftime(date_submitted, '%Y-%m-%d %H:%M:%S') AS date_submitted,
                  strftime(date_updated, '%Y-%m-%d %H:%M:%S') AS date_updated)
FROM staged_rows

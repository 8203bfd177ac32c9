-- with: staged_rows
-- The days that the staged rows need in the calendar.
SELECT DISTINCT day
FROM (SELECT unnest([date_submitted::DATE, date_updated::DATE, snapshot_date, snapshot_date - 1])
                 AS day
      FROM staged_rows)
WHERE day IS NOT NULL

-- with: staged_days
SELECT *, false AS is_new FROM dim_calendar
UNION ALL
SELECT strftime(day, '%Y%m%d')::BIGINT AS id, day, day(day)::INTEGER, month(day)::INTEGER,
       year(day)::INTEGER, true
FROM staged_days
WHERE id NOT IN (SELECT date_id FROM dim_calendar)

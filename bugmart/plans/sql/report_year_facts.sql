-- with: facts
-- The facts that the calendar places in the report year.
SELECT facts.*, cal_month
FROM facts JOIN dim_calendar ON date_id = date_submitted_id
WHERE cal_year = 2025

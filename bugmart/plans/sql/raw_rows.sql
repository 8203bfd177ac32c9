-- The raw rows that cleaned_rows works on.
SELECT * FROM dump_rows

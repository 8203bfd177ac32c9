-- with: staged_rows
SELECT * FROM staged_rows

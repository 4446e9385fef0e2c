WITH raw AS (FROM lms_loan_daily)
SELECT * FROM ${label_rows} WHERE day(snapshot_date) = 1 AND snapshot_date >= DATE '2023-01-01'

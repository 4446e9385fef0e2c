WITH raw AS (FROM lms_loan_daily)
SELECT * FROM ${silver_rows} WHERE day(snapshot_date) <> 1

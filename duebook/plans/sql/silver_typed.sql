WITH raw AS (FROM lms_loan_daily)
SELECT * FROM ${typed_rows}

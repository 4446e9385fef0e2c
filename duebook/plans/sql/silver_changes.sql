-- The distinct changes as silver rows, whatever their date.
WITH raw AS (SELECT DISTINCT * FROM lms_loan_changes)
SELECT * FROM ${silver_rows}

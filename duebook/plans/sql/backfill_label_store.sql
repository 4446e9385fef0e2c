WITH raw AS (FROM lms_loan_daily)
SELECT * FROM ${label_rows} WHERE snapshot_date IN ${backfill_dates}

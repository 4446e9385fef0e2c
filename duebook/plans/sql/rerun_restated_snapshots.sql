WITH raw AS (FROM lms_loan_restated)
SELECT * FROM ${label_rows} WHERE snapshot_date IN ${restated_dates}
UNION ALL
SELECT * FROM ${backfill_label_store} WHERE snapshot_date NOT IN ${restated_dates}

WITH raw AS (
    SELECT *, overdue_amt AS overdue_cell FROM lms_loan_daily
)
SELECT
    loan_id,
    customer_id,
    snapshot_date,
    dpd,
    if(dpd >= 30, 1, 0) AS label,
    CASE
        WHEN coalesce(overdue_cell, '') NOT SIMILAR TO
            '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*'
        THEN 'overdue_unknown'
        WHEN dpd IS NULL THEN 'dpd_null'
        WHEN dpd IN (28, 29) THEN 'short_february'
        WHEN dpd >= 30 AND overdue_amt < 1 THEN 'tiny_arrears'
    END AS reason
FROM ${silver_rows}
WHERE snapshot_date IN ${backfill_dates} AND mob = 6 AND reason IS NOT NULL

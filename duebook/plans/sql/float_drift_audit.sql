WITH raw AS (
    SELECT
        *,
        CAST(TRY_CAST(due_amt AS DECIMAL(14, 2)) * 100 AS BIGINT) AS due_cents,
        CAST(TRY_CAST(overdue_amt AS DECIMAL(14, 2)) * 100 AS BIGINT) AS overdue_cents
    FROM lms_loan_daily
    WHERE due_amt SIMILAR TO ' *[0-9]{1,12}([.][0-9]{1,2})? *'
        AND overdue_amt SIMILAR TO ' *[0-9]{1,12}([.][0-9]{1,2})? *'
)
SELECT
    loan_id,
    snapshot_date,
    mob,
    due_amt,
    overdue_amt,
    installments_missed,
    overdue_cents // due_cents + sign(overdue_cents % due_cents) AS exact_missed
FROM ${silver_rows}
WHERE snapshot_date IN ${backfill_dates}
    AND CASE WHEN due_cents > 0 AND overdue_cents > 0 THEN installments_missed <> exact_missed END

SELECT
    loan_id,
    min(snapshot_date) AS first_bad_date,
    first(dpd ORDER BY snapshot_date, dpd DESC) AS first_bad_dpd,
    max(snapshot_date) AS last_bad_date,
    CAST(count(DISTINCT snapshot_date) AS INTEGER) AS bad_months
FROM ${silver_backfill}
WHERE loan_id IS NOT NULL AND dpd >= 30
GROUP BY loan_id

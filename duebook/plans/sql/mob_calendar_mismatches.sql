SELECT
    loan_id,
    loan_start_date,
    snapshot_date,
    mob,
    CAST(datediff('month', loan_start_date, snapshot_date) AS INTEGER) AS calendar_mob,
    6 IN (mob, calendar_mob) AS affects_label
FROM ${silver_backfill}
WHERE mob <> calendar_mob

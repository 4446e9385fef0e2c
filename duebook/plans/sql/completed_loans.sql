SELECT *, if(dpd >= 30, 1, 0) AS dpd_flag
FROM ${silver_backfill}
WHERE loan_start_date < DATE '2024-01-01'

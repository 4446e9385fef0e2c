SELECT
    customer_id,
    snapshot_date,
    max(if(mob = 6 AND dpd >= 30, 1, 0)) AS own_label,
    max(if(dpd >= 30, 1, 0)) AS cross_label,
    count(DISTINCT loan_id) AS loans,
    count(DISTINCT loan_id) FILTER (dpd >= 30) AS bad_loans
FROM ${silver_backfill}
WHERE customer_id IS NOT NULL
GROUP BY customer_id, snapshot_date
HAVING bool_or(mob = 6)

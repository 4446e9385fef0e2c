SELECT
    CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage,
    mob,
    count(*) AS row_count,
    count(*) FILTER (dpd >= 30) AS bad_rows,
    bad_rows / row_count AS bad_rate,
    sum(if(dpd >= 30, greatest(balance::DOUBLE, 0), 0))
        / nullif(sum(greatest(balance::DOUBLE, 0)), 0) AS bad_balance_share
FROM ${silver_backfill}
WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob

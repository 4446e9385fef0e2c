WITH book AS (
    SELECT
        CAST(date_trunc('month', min(loan_start_date)) AS DATE) AS vintage,
        min(mob) FILTER (dpd >= 30) AS first_bad_mob
    FROM ${silver_backfill}
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
), aged AS (
    SELECT *, unnest(generate_series(0, datediff('month', vintage, DATE '2024-12-01'))) AS age
    FROM book
    WHERE vintage IN ${backfill_dates}
)
SELECT
    vintage,
    CAST(age AS INTEGER) AS mob,
    count(*) AS loans,
    count(*) FILTER (first_bad_mob <= age) AS ever_bad_loans,
    ever_bad_loans / loans AS ever_bad_rate
FROM aged
GROUP BY vintage, age

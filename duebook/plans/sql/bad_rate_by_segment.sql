WITH described AS (
    SELECT
        CAST(tenure AS VARCHAR) AS term,
        CASE
            WHEN loan_amt <= 0 THEN 'none'
            WHEN loan_amt < 5000 THEN 'small'
            WHEN loan_amt < 20000 THEN 'medium'
            ELSE 'large'
        END AS size,
        ifnull(strftime(loan_start_date, '%Y') || 'Q' || quarter(loan_start_date), 'none') AS began,
        dpd
    FROM ${silver_backfill}
    WHERE mob = 6
)
SELECT
    coalesce(term, 'all') AS tenure_group,
    coalesce(size, 'all') AS size_band,
    coalesce(began, 'all') AS start_quarter,
    count(*) AS row_count,
    count(*) FILTER (dpd >= 30) AS bad_rows,
    bad_rows / row_count AS bad_rate
FROM described
GROUP BY CUBE (term, size, began)
HAVING row_count > 0

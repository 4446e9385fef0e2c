WITH months AS ${bucketed_months}, moves AS (
    SELECT
        earlier.snapshot_date,
        earlier.bucket AS from_bucket,
        coalesce(later.bucket, 'gone') AS to_bucket,
        count(*) AS loans
    FROM months AS earlier LEFT JOIN months AS later
        ON later.loan_id = earlier.loan_id
        AND later.snapshot_date = earlier.snapshot_date + INTERVAL 1 MONTH
    WHERE earlier.snapshot_date < DATE '2024-12-01'
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate FROM moves

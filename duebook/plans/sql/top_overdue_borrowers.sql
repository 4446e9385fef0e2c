WITH borrowers AS (
    SELECT snapshot_date, customer_id, count(*) AS loans, sum(overdue_amt::DOUBLE) AS total_overdue
    FROM ${silver_loan_months}
    WHERE customer_id IS NOT NULL AND overdue_amt >= 1
    GROUP BY snapshot_date, customer_id
)
SELECT
    snapshot_date,
    CAST(row_number() OVER (book ORDER BY total_overdue DESC, customer_id) AS INTEGER) AS rank_no,
    customer_id,
    loans,
    total_overdue,
    total_overdue / sum(total_overdue) OVER book AS overdue_share
FROM borrowers
WINDOW book AS (PARTITION BY snapshot_date)
QUALIFY rank_no <= 10

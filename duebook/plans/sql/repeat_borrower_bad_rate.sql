WITH judged AS (
    SELECT snapshot_date, label, CASE
        WHEN min(snapshot_date) FILTER (label = 1) OVER borrower < snapshot_date THEN 'some_bad'
        WHEN min(snapshot_date) OVER borrower < snapshot_date THEN 'all_good'
        ELSE 'none'
    END AS borrower_history
    FROM ${one_label_per_loan}
    WHERE customer_id IS NOT NULL
    WINDOW borrower AS (PARTITION BY customer_id)
)
SELECT
    snapshot_date,
    borrower_history,
    count(*) AS loans,
    count(*) FILTER (label = 1) AS bad_loans,
    bad_loans / loans AS bad_rate
FROM judged
GROUP BY snapshot_date, borrower_history

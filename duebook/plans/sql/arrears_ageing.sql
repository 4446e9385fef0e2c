SELECT
    snapshot_date,
    bucket,
    count(*) AS loans,
    sum(greatest(balance::DOUBLE, 0)) AS total_balance,
    sum(greatest(overdue_amt::DOUBLE, 0)) AS total_overdue,
    sum(greatest(due_amt::DOUBLE, 0)) AS total_due,
    sum(greatest(paid_amt::DOUBLE, 0)) AS total_paid,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS loan_share
FROM ${bucketed_months}
GROUP BY snapshot_date, bucket

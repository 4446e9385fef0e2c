WITH months AS ${silver_loan_months}
SELECT
    later.loan_id,
    later.snapshot_date,
    earlier.overdue_amt AS previous_overdue,
    later.overdue_amt,
    earlier.overdue_amt::DOUBLE + later.due_amt - later.paid_amt AS expected_overdue
FROM months AS earlier JOIN months AS later
    ON later.loan_id = earlier.loan_id
    AND later.snapshot_date = earlier.snapshot_date + INTERVAL 1 MONTH
WHERE abs(later.overdue_amt - expected_overdue) > 1

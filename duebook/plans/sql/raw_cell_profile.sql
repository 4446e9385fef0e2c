WITH raw AS (
    SELECT *, lms_loan_daily AS written FROM lms_loan_daily
), cells AS (
    SELECT
        coalesce(strftime(snapshot_date, '%Y-%m'), 'none') AS snapshot_month,
        unnest([
            'loan_id', 'customer_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
            'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'
        ]) AS column_name,
        unnest([
            written.loan_id, written.customer_id, written.loan_start_date, written.tenure,
            written.installment_num, written.loan_amt, written.due_amt, written.paid_amt,
            written.overdue_amt, written.balance, written.snapshot_date
        ]) AS cell,
        unnest([
            length(loan_id), length(customer_id), year(loan_start_date), tenure, installment_num,
            loan_amt, due_amt, paid_amt, overdue_amt, balance, year(snapshot_date)
        ]) AS reading
    FROM ${typed_rows}
)
SELECT
    snapshot_month,
    column_name,
    count(*) FILTER (coalesce(cell, '') = '') AS missing_cells,
    count(*) FILTER (cell <> '' AND reading IS NULL) AS unreadable_cells,
    count(*) FILTER (isnan(reading)) AS nan_cells,
    count(*) FILTER (NOT isnan(reading)) AS good_cells
FROM cells
GROUP BY snapshot_month, column_name

-- The rows of an enclosing table named raw as silver rows, whatever their date.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(tenure, 0) AS tenure,
        coalesce(installment_num, 0) AS installment_num,
        CASE WHEN NOT isnan(loan_amt) THEN loan_amt ELSE 0 END AS loan_amt,
        CASE WHEN NOT isnan(due_amt) THEN due_amt ELSE 0 END AS due_amt,
        CASE WHEN NOT isnan(paid_amt) THEN paid_amt ELSE 0 END AS paid_amt,
        CASE WHEN NOT isnan(overdue_amt) THEN overdue_amt ELSE 0 END AS overdue_amt,
        CASE WHEN NOT isnan(balance) THEN balance ELSE 0 END AS balance
    )
    FROM ${typed_rows}
), counted AS (
    SELECT
        *,
        installment_num AS mob,
        coalesce(
            TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INTEGER), 0
        ) AS installments_missed
    FROM filled
), dated AS (
    SELECT
        *,
        CASE
            WHEN installments_missed
                BETWEEN 1 AND datediff('month', DATE '0001-01-01', snapshot_date)
            THEN CAST(snapshot_date - to_months(installments_missed) AS DATE)
        END AS first_missed_date
    FROM counted
)
SELECT *, CAST(if(overdue_amt > 0, snapshot_date - first_missed_date, 0) AS INTEGER) AS dpd
FROM dated

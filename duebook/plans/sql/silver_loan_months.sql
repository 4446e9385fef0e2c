SELECT *
FROM ${silver_backfill}
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id, snapshot_date
    ORDER BY
        dpd DESC NULLS LAST, overdue_amt DESC, customer_id DESC NULLS LAST,
        loan_start_date DESC NULLS LAST, tenure DESC, installment_num DESC, loan_amt DESC,
        due_amt DESC, paid_amt DESC, balance DESC, installments_missed DESC
) = 1

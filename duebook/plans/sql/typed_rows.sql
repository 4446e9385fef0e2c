-- The rows of an enclosing table named raw, with their cells read as the declared types.
WITH stripped AS (
    SELECT
        * EXCLUDE (
            loan_start_date, snapshot_date, tenure, installment_num,
            loan_amt, due_amt, paid_amt, overdue_amt, balance
        ),
        regexp_extract(
            COLUMNS(['loan_start_date', 'snapshot_date']),
            '^[[:space:]]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|[[:space:]]*$)',
            1
        ),
        regexp_extract(
            lower(COLUMNS([
                'tenure', 'installment_num',
                'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance'
            ])),
            '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan)[[:space:]]*$',
            1
        )
    FROM raw
)
SELECT
    nullif(loan_id, '') AS loan_id,
    nullif(customer_id, '') AS customer_id,
    TRY_CAST(if(loan_start_date >= '0001', loan_start_date, NULL) AS DATE) AS loan_start_date,
    TRY_CAST(trunc(TRY_CAST(tenure AS DOUBLE)) AS INTEGER) AS tenure,
    TRY_CAST(trunc(TRY_CAST(installment_num AS DOUBLE)) AS INTEGER) AS installment_num,
    TRY_CAST(loan_amt AS FLOAT) AS loan_amt,
    TRY_CAST(due_amt AS FLOAT) AS due_amt,
    TRY_CAST(paid_amt AS FLOAT) AS paid_amt,
    TRY_CAST(overdue_amt AS FLOAT) AS overdue_amt,
    TRY_CAST(balance AS FLOAT) AS balance,
    TRY_CAST(if(snapshot_date >= '0001', snapshot_date, NULL) AS DATE) AS snapshot_date,
    * EXCLUDE (
        loan_id, customer_id, loan_start_date, tenure, installment_num,
        loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date
    )
FROM stripped

WITH typed AS (
    WITH raw AS (FROM lms_loan_daily)
    SELECT * FROM ${typed_rows}
), stated AS (
    SELECT
        * EXCLUDE (loan_amt, due_amt, paid_amt, overdue_amt, balance),
        nullif(COLUMNS(['loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance']), 'nan'::FLOAT)
    FROM typed
    WHERE loan_id IS NOT NULL AND day(snapshot_date) = 1
), aged AS (
    SELECT
        *,
        TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INTEGER) AS missed,
        CASE
            WHEN overdue_amt IS NULL OR overdue_amt <= 0 THEN 0
            WHEN missed BETWEEN 1 AND datediff('month', DATE '0001-01-01', snapshot_date) THEN missed
        END AS months_behind
    FROM stated
), months AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY loan_id) AS first_date
    FROM aged
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date
        ORDER BY
            months_behind DESC, overdue_amt DESC, customer_id DESC, loan_start_date DESC,
            tenure DESC, installment_num DESC, loan_amt DESC, due_amt DESC, paid_amt DESC,
            balance DESC
    ) = 1
), carried AS (
    SELECT
        loan_id,
        CAST(snapshot_date + INTERVAL 1 MONTH AS DATE) AS snapshot_date,
        coalesce(balance < 1 AND overdue_amt < 1, false) AS was_clear
    FROM months
), moves AS (
    SELECT snapshot_date, first_date, was_clear
    FROM months FULL JOIN carried USING (loan_id, snapshot_date)
), counted AS (
    SELECT
        snapshot_date,
        count(was_clear) AS opening_loans,
        count(*) FILTER (first_date = snapshot_date) AS new_loans,
        count(*) FILTER (first_date < snapshot_date AND was_clear IS NULL) AS returned_loans,
        count(*) FILTER (first_date IS NULL AND was_clear) AS settled_loans,
        count(*) FILTER (first_date IS NULL AND NOT was_clear) AS vanished_loans,
        count(first_date) AS closing_loans,
        snapshot_date > (SELECT min(first_date) FROM months) AS has_past
    FROM ${backfill_dates} LEFT JOIN moves USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT
    snapshot_date,
    if(has_past, opening_loans, NULL) AS opening_loans,
    if(has_past, new_loans, NULL) AS new_loans,
    if(has_past, returned_loans, NULL) AS returned_loans,
    if(has_past, settled_loans, NULL) AS settled_loans,
    if(has_past, vanished_loans, NULL) AS vanished_loans,
    closing_loans
FROM counted

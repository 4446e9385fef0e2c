WITH months AS ${silver_loan_months}, looking_back AS (
    SELECT
        owing.*,
        bill.snapshot_date AS billed_on,
        sum(greatest(bill.due_amt::DOUBLE, 0)) OVER back >= owing.overdue_amt::DOUBLE - 1 AS covers,
        row_number() OVER back = datediff('month', billed_on, owing.snapshot_date) + 1 AS unbroken
    FROM months AS owing JOIN months AS bill
        ON bill.loan_id = owing.loan_id AND bill.snapshot_date <= owing.snapshot_date
    WHERE owing.overdue_amt > 1
    WINDOW back AS (
        PARTITION BY owing.loan_id, owing.snapshot_date ORDER BY bill.snapshot_date DESC
    )
)
SELECT
    loan_id,
    snapshot_date,
    mob,
    overdue_amt,
    dpd,
    max(billed_on) FILTER (covers AND unbroken) AS oldest_unpaid_date,
    CAST(snapshot_date - oldest_unpaid_date AS INTEGER) AS schedule_dpd
FROM looking_back
GROUP BY loan_id, snapshot_date, mob, overdue_amt, dpd

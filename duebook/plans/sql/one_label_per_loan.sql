SELECT
    loan_id,
    customer_id,
    label,
    snapshot_date,
    count(*) OVER loan AS label_rows,
    min(label) OVER loan <> max(label) OVER loan AS conflicting
FROM ${backfill_label_store}
WHERE loan_id IS NOT NULL
WINDOW loan AS (PARTITION BY loan_id)
QUALIFY row_number() OVER (loan ORDER BY snapshot_date, label DESC, customer_id NULLS LAST) = 1
